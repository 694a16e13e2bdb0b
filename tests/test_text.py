"""Splitting, envelopes, decoding and small text helpers."""

from __future__ import annotations

from datetime import datetime, timezone

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedkeeper.functions import text as tx
from feedkeeper.functions.charsets import AT_ONCE, decode_in_pieces
from feedkeeper.layout import CREW_LAYOUT as L
from feedkeeper.operators.envelope import open_envelopes
from tests import model

B = "﻿"

SPLITS = [
    ("a,b", ["a", "b"]),
    ("a,,b", ["a", "b"]),
    (",a", ["a"]),
    ("a,", ["a", ""]),
    ("", []),
    (f"{B}a,{B}{B}b", ["a", "b"]),
    (f"{B}a{B}b", ["a"]),
    (f"a{B}b", [f"a{B}b"]),
    (f"{B},a", ["", "a"]),
    (",", [""]),
    (",,", [""]),
    ("a", ["a"]),
]


def test_split_strip_bom(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(SPLITS)], "i int, s string")
    got = {r.i: r.t for r in df.select("i", tx.split_strip_bom(F.col("s"), ",").alias("t")).collect()}
    for i, (s, want) in enumerate(SPLITS):
        assert got[i] == want, s
        assert model.split_strip_bom(s, ",") == want, s


def test_split_keeps_null(spark):
    df = spark.createDataFrame([(None,)], "s string")
    assert df.select(tx.split_strip_bom(F.col("s"), ",")).first()[0] is None


def test_split_separator_is_literal(spark):
    df = spark.createDataFrame([("a.*b.*c",), ("a\\Eb",)], "s string")
    got = [r[0] for r in df.select(tx.split_strip_bom(F.col("s"), ".*")).collect()]
    assert got[0] == ["a", "b", "c"]
    got = [r[0] for r in df.select(tx.split_strip_bom(F.col("s"), "\\E")).collect()]
    assert got[1] == ["a", "b"]


O, C = L.open_marker, L.close_marker
ENVELOPES = [
    (f"<M>{O}X{C}</M>", "X", True),
    (f"<M>{O}{B}X{C}</M>", "X", True),
    (f"<M>{O}X{C}", "X", True),
    (f"{B}{O}X{C}", "X", True),
    (f"<M>{O}X", "X", False),
    (f"<M>{O}X</M>", "X</M>", False),
    (f"<M>{O}X{C}{O}Y{C}</M>", "X", False),
    (f"{O}X{C}{O}Y{C}", "Y", True),
    (f"<M>{O}{C}</M>", "</M>", False),
    (f"{O}X{C}", None, False),
    ("<M>X</M>", None, False),
    (f"<M>{O}", None, False),
    ("", None, False),
]


def test_envelopes(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(ENVELOPES)], "i int, text string")
    got = {r.i: (r.payload, r.envelope_ok) for r in open_envelopes(df).collect()}
    for i, (text, payload, ok) in enumerate(ENVELOPES):
        assert got[i] == (payload, ok), text
        assert model.envelope(text) == (payload, ok), text


def test_decode_replaces_bad_bytes(spark):
    df = spark.createDataFrame([(bytearray(b"A\xffB"),), (bytearray(b"\xe4\xb8A"),), (bytearray("﻿x".encode()),)],
                               "v binary")
    got = [r[0] for r in df.select(tx.decode_text(F.col("v"))).collect()]
    assert got == ["A�B", "�A", "﻿x"]
    valid = [r[0] for r in df.select(tx.is_valid_utf8(F.col("v"))).collect()]
    assert valid == [False, False, True]


def test_decode_gb18030(spark):
    raw = "机长 航班任务搭机".encode("gb18030") + b"\xff"
    df = spark.createDataFrame([(bytearray(raw),)], "v binary")
    assert df.select(tx.decode_text(F.col("v"), "GB18030")).first()[0] == raw.decode("gb18030", "replace")


def test_decoding_holds_few_texts_at_once(spark):
    values = [None if i % 7 == 0 else f"机长 {i}".encode("gb18030") for i in range(3 * AT_ONCE + 5)]
    want = [v and v.decode("gb18030") for v in values]
    pieces = list(decode_in_pieces(lambda b: b.decode("gb18030"))(iter([pa.array(values, pa.binary())])))
    assert max(map(len, pieces)) == AT_ONCE
    assert [text for piece in pieces for text in piece.to_pylist()] == want
    df = spark.createDataFrame([(i, v and bytearray(v)) for i, v in enumerate(values)], "i int, v binary").coalesce(1)
    assert [r[0] for r in df.select(tx.decode_text(F.col("v"), "GB18030"), "i").orderBy("i").collect()] == want


def test_blank_to_null(spark):
    df = spark.createDataFrame([("",), (" ",), ("a",), (None,), (B,)], "s string")
    once = df.select(tx.blank_to_null(F.col("s")).alias("s"))
    twice = once.select(tx.blank_to_null(F.col("s")).alias("s"))
    assert [r.s for r in once.collect()] == [None, " ", "a", None, B]
    assert [r.s for r in twice.collect()] == [r.s for r in once.collect()]


def test_digits_number_orders_numerically(spark):
    vals = ["10", "9", "0009", "123456789012345678901234567890", "0", "000", "x1", "", "1 "]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    rows = df.select("s", tx.digits_number(F.col("s")).alias("n")).where(F.col("n").isNotNull()).orderBy("n").collect()
    assert {r.s for r in rows} == {"10", "9", "0009", "123456789012345678901234567890", "0", "000"}
    nums = [int(r.s) for r in rows]
    assert nums == sorted(nums)
    same = df.where(F.col("s").isin("9", "0009")).select(tx.digits_number(F.col("s")).alias("n")).distinct()
    assert same.count() == 1


@pytest.mark.parametrize(
    "text,want",
    [
        ("2026-03-02 00:24:41", datetime(2026, 3, 2, 0, 24, 41, tzinfo=timezone.utc)),
        ("20260302002441", datetime(2026, 3, 2, 0, 24, 41, tzinfo=timezone.utc)),
        ("2026-03-02T08:24:41.5+08:00", datetime(2026, 3, 2, 0, 24, 41, 500000, tzinfo=timezone.utc)),
        ("2026-03-02T00:24:41Z", datetime(2026, 3, 2, 0, 24, 41, tzinfo=timezone.utc)),
        ("2026-03-02", None),
        ("02/03/2026 00:24", None),
        ("", None),
    ],
)
def test_parse_send_time(spark, text, want):
    df = spark.createDataFrame([(text,)], "s string")
    got = df.select(F.unix_micros(tx.parse_send_time(F.col("s")))).first()[0]
    assert got == (None if want is None else int(want.timestamp() * 1_000_000))


def test_read_refuses_other_schema(spark, scratch):
    from feedkeeper.sources.messages import SchemaMismatch, read_messages

    good = f"{scratch}/good"
    spark.createDataFrame([("q1", "m", None, bytearray(b"x"))],
                          "source string, message_id string, received_at timestamp, value binary") \
        .write.parquet(good)
    assert read_messages(spark, good).count() == 1
    bad = f"{scratch}/bad"
    spark.createDataFrame([("q1", "m", None, "x")],
                          "source string, message_id string, received_at timestamp, value string") \
        .write.parquet(bad)
    with pytest.raises(SchemaMismatch):
        read_messages(spark, bad)
    extra = f"{scratch}/extra"
    spark.createDataFrame([("q1", "m", None, bytearray(b"x"), 1)],
                          "source string, message_id string, received_at timestamp, value binary, n int") \
        .write.parquet(extra)
    with pytest.raises(SchemaMismatch):
        read_messages(spark, extra, streaming=True)


def test_read_message_files(spark, scratch):
    import os

    from feedkeeper.sources.messages import MESSAGE_SCHEMA, read_message_files
    from feedkeeper.plans.stage import stage_deliveries

    folder = f"{scratch}/files"
    os.makedirs(folder)
    # Made-up messages, one per landed file.
    bodies = ["<M><TopicData><![CDATA[<R><SysInfo><MessageSequenceID>0</MessageSequenceID>"
              "</SysInfo></R>]]></TopicData></M>", ""]
    for i, body in enumerate(bodies):
        with open(f"{folder}/m{i}.xml", "w", encoding="utf-8") as fh:
            fh.write(body)
    df = read_message_files(spark, folder, "q9", glob="*.xml")
    assert [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in MESSAGE_SCHEMA.fields]
    st = stage_deliveries(df).select("source", "messagesequenceid", "status").collect()
    assert [tuple(r) for r in st] == [("q9", "0", 1)]
