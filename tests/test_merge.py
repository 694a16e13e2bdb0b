"""Last write wins and the upsert, on small made-up batches and against the model."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from feedkeeper.layout import CREW_LAYOUT as L
from feedkeeper.operators.atomic import ColumnLimit
from feedkeeper.operators.merge import last_write_wins, merge_action_counts, merge_upsert
from feedkeeper.plans.load import tag_messages
from feedkeeper.plans.stage import accepted_rows
from tests import model
from tests.helpers import T0, crew_xml, feed_df, message

NOW = datetime(2026, 3, 30, tzinfo=timezone.utc)
OLD = datetime(2026, 2, 1, tzinfo=timezone.utc)


def _roster_row(**values):
    row = {c: None for c in L.text_columns}
    row.update(values)
    row["create_time"] = OLD
    row["update_time"] = OLD
    return row


def _roster(spark, rows):
    schema = ", ".join(f"{c} string" for c in L.text_columns) + ", create_time timestamp, update_time timestamp"
    return spark.createDataFrame([tuple(r[c] for c in L.table_columns) for r in rows], schema)


def _load(spark, target_rows, messages, limits=None):
    feed = feed_df(spark, messages)
    tagged = tag_messages(feed, limits or {})
    rows = last_write_wins(accepted_rows(tagged))
    return merge_upsert(_roster(spark, target_rows), rows, NOW)


def _key(r):
    return tuple(r[k] for k in L.key)


def test_later_entry_and_later_message_win(spark):
    m1 = message(seq="5", crew=[crew_xml(Id_No="A", Post="p1"), crew_xml(Id_No="A", Post="p2")])
    m2 = message(seq="5", crew=[crew_xml(Id_No="A", Post="p3")])
    got = _load(spark, [], [("b", m2, 10), ("a", m1, 5)]).collect()
    assert [(r.id_no, r.post) for r in got] == [("A", "p3")]
    # Same second: message id decides.
    got = _load(spark, [], [("b", m1, 5), ("a", m2, 5)]).collect()
    assert [(r.id_no, r.post) for r in got] == [("A", "p2")]


def test_update_overwrites_with_null_and_keeps_create_time(spark):
    target = [_roster_row(messagesequenceid="5", flight_id="F1", mm_leg_id="1", id_no="A", post="old", sex="M"),
              _roster_row(messagesequenceid="5", flight_id="F1", mm_leg_id="1", id_no="Z", post="stay")]
    m = message(seq="5", crew=[crew_xml(Id_No="A", Post="new")])
    got = {r.id_no: r for r in _load(spark, target, [("a", m, 0)]).collect()}
    assert got["A"].post == "new" and got["A"].sex is None
    assert got["A"].create_time.replace(tzinfo=timezone.utc) == OLD
    assert got["A"].update_time.replace(tzinfo=timezone.utc) == NOW
    assert got["Z"].post == "stay" and got["Z"].update_time.replace(tzinfo=timezone.utc) == OLD


def test_null_key_rows_insert_on_every_delivery(spark):
    m = message(seq="5", crew=[crew_xml(Post="x"), crew_xml(Post="y"), crew_xml(Id_No="A")])
    target = [_roster_row(messagesequenceid="5", flight_id="F1", mm_leg_id="1", post="x")]
    got = _load(spark, target, [("a", m, 0), ("a", m, 0), ("b", m, 3)]).collect()
    nulls = Counter(r.post for r in got if r.id_no is None)
    assert nulls == Counter({"x": 1 + 3, "y": 3})
    assert sum(1 for r in got if r.id_no == "A") == 1


def test_rejected_message_does_not_displace_good_row(spark):
    limits = {"post": ColumnLimit(3, False)}
    good = message(seq="5", crew=[crew_xml(Id_No="A", Post="ok")])
    bad = message(seq="5", crew=[crew_xml(Id_No="A", Post="toolong")])
    got = _load(spark, [], [("a", good, 0), ("b", bad, 5)], limits).collect()
    assert [(r.id_no, r.post) for r in got] == [("A", "ok")]


def test_not_null_limit_counts_blank_as_null(spark):
    limits = {"messagesequenceid": ColumnLimit(32, True)}
    tagged = tag_messages(feed_df(spark, [("a", message(seq="", crew=[crew_xml(Id_No="A")]), 0),
                                         ("b", message(seq="", crew=[]), 0)]), limits)
    got = {r.message_id: (r.status, r.reason) for r in tagged.collect()}
    assert got == {"a": (-1, "rejected"), "b": (1, None)}


def test_one_plan_without_a_forced_broadcast(spark):
    target = [_roster_row(messagesequenceid=str(s), flight_id="F1", mm_leg_id="1", id_no=i, post="t")
              for s in range(1, 6) for i in "AB"]
    msgs = [("a", message(seq="2", crew=[crew_xml(Id_No="A", Post="n")]), 0),
            ("b", message(seq="9", crew=[crew_xml(Id_No="A", Post="n")]), 1)]
    feed = feed_df(spark, msgs)
    rows = last_write_wins(accepted_rows(tag_messages(feed, {})))
    merged = merge_upsert(_roster(spark, target), rows, NOW)
    posts = Counter((r.messagesequenceid, r.id_no, r.post) for r in merged.collect())
    expected = Counter({(str(s), i, "t"): 1 for s in range(1, 6) for i in "AB"} | {("9", "A", "n"): 1, ("2", "A", "n"): 1})
    del expected["2", "A", "t"]
    assert posts == expected
    assert "hint" not in merged._jdf.queryExecution().logical().toString().lower()


def test_random_batches_match_row_by_row_model(spark):
    rnd = random.Random(7)
    ids = ["A", "B", "C", ""]
    target = [_roster_row(messagesequenceid=str(s), flight_id="F1", mm_leg_id="1", id_no=i, post="t0")
              for s in range(3) for i in "AB"]
    target.append(_roster_row(messagesequenceid="1", flight_id="F1", mm_leg_id=None, id_no="A", post="t0"))
    msgs = []
    for n in range(25):
        crew = [crew_xml(Id_No=rnd.choice(ids), Post=rnd.choice(["p", "q", ""]), Sex=rnd.choice(["M", ""]))
                for _ in range(rnd.randint(0, 4))]
        leg = rnd.choice(["1", "1", ""])
        msgs.append((f"m{rnd.randint(0, 12):02d}", message(seq=str(rnd.randint(0, 4)), leg=leg, crew=crew),
                     rnd.randint(0, 20)))
    got = Counter(tuple(r) for r in _load(spark, target, msgs).select(*L.text_columns, "update_time").collect())
    deliveries = [{"message_id": m, "received_at": T0 + timedelta(seconds=s), "value": v.encode()} for m, v, s in msgs]
    want_rows = model.load(target, deliveries, {}, NOW)
    want = Counter(tuple(r[c] for c in L.text_columns) + (r["update_time"].replace(tzinfo=None),) for r in want_rows)
    got = Counter({k[:-1] + (k[-1].replace(tzinfo=None),): v for k, v in got.items()})
    assert got == want


def test_merge_action_counts(spark):
    target = [_roster_row(messagesequenceid="5", flight_id="F1", mm_leg_id="1", id_no="A")]
    m = message(seq="5", crew=[crew_xml(Id_No="A"), crew_xml(Id_No="B"), crew_xml(Post="n")])
    rows = last_write_wins(accepted_rows(tag_messages(feed_df(spark, [("a", m, 0)]), {})))
    got = {r.action: (r.rows, r.target_rows) for r in merge_action_counts(_roster(spark, target), rows).collect()}
    assert got == {"update": (1, 1), "insert": (2, 0)}


def test_last_write_wins_keeps_message_and_position(spark):
    m = message(seq="5", crew=[crew_xml(Id_No="A", Post="p1"), crew_xml(Id_No="A", Post="p2")])
    rows = last_write_wins(accepted_rows(tag_messages(feed_df(spark, [("a", m, 0)]), {})))
    assert rows.select("message_id", "crew_pos", "post").collect() == [("a", 1, "p2")]
    assert rows.columns == ["message_id", "crew_pos"] + L.text_columns
    assert rows.where(F.col("id_no").isNull()).count() == 0


def test_result_does_not_depend_on_partitioning(spark):
    rnd = random.Random(11)
    msgs = []
    for n in range(30):
        crew = [crew_xml(Id_No=rnd.choice(["A", "B", ""]), Post=rnd.choice(["p", "q"])) for _ in range(rnd.randint(0, 3))]
        msgs.append((f"m{rnd.randint(0, 15):02d}", message(seq=str(rnd.randint(0, 3)), crew=crew), rnd.randint(0, 5)))
    target = [_roster_row(messagesequenceid="1", flight_id="F1", mm_leg_id="1", id_no="A", post="t")]
    results = []
    for parts in (1, 7):
        feed = feed_df(spark, msgs).repartition(parts)
        rows = last_write_wins(accepted_rows(tag_messages(feed, {})))
        merged = merge_upsert(_roster(spark, target).repartition(parts), rows, NOW)
        results.append(Counter(tuple(r) for r in merged.collect()))
    assert results[0] == results[1]
