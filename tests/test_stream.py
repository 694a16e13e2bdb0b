"""The streaming load: micro-batches, restart from the checkpoint, replay."""

from __future__ import annotations

import functools
import os
import sqlite3
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from feedkeeper.layout import CREW_LAYOUT as L
from feedkeeper.operators.atomic import ColumnLimit
from feedkeeper.plans.load import load_batch
from feedkeeper.sinks.store import SnapshotTable
from feedkeeper.sources.landed import landed_file_names, open_landed_files
from feedkeeper.sources.messages import MESSAGE_SCHEMA, SchemaMismatch, read_messages
from feedkeeper.streaming.ingest import SinkSettings, ingest_stream
from feedkeeper.streaming.roster import fold_changes, latest_roster
from tests.helpers import crew_xml, feed_df, message

LIMITS = {"post": ColumnLimit(5, False)}


def _messages():
    return [
        [("a1", message(seq="1", crew=[crew_xml(Id_No="A", Post="p"), crew_xml(Post="nokey")]), 0),
         ("a2", "<Msg>no envelope</Msg>", 1)],
        [("b1", message(seq="1", crew=[crew_xml(Id_No="A", Post="q")]), 100),
         ("b2", message(seq="2", crew=[crew_xml(Id_No="B", Post="toolong")]), 101)],
        [("c1", message(seq="1", crew=[crew_xml(Post="nokey")]), 200), ("c1", message(seq="1", crew=[crew_xml(Post="nokey")]), 200),
         ("c2", b"", 201)],
    ]


def _land(spark, folder, batches):
    for i, batch in enumerate(batches):
        feed_df(spark, batch).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(len(batches))]


def _empty_roster(spark):
    schema = ", ".join(f"{c} string" for c in L.text_columns) + ", create_time timestamp, update_time timestamp"
    return spark.createDataFrame([], schema)


def _clock():
    t = [datetime(2026, 3, 30, tzinfo=timezone.utc)]

    def now():
        t[0] += timedelta(seconds=1)
        return t[0]

    return now


def _stream(spark, scratch, fail_at=None):
    batches = _messages()
    parts = _land(spark, f"{scratch}/landed", batches)
    landing = f"{scratch}/landing"
    settings = SinkSettings(out_root=f"{scratch}/out", roster_path=f"{scratch}/roster")
    state = {"failed": fail_at is None, "runs": 0}

    def after(batch_id):
        if not state["failed"] and batch_id == fail_at:
            state["failed"] = True
            raise RuntimeError("made-up failure between the outputs and the commit")

    clock = _clock()
    for i, part in enumerate(parts):
        # Land one more file, then let the stream take what is there.
        spark.read.parquet(part).write.mode("append").parquet(landing)
        for _attempt in range(2):
            stream = read_messages(spark, landing, streaming=True, max_files_per_trigger=1)
            q = ingest_stream(spark, stream, lambda: settings, LIMITS,
                              f"{scratch}/checkpoint", trigger={"availableNow": True}, clock=clock,
                              after_batch=after)
            state["runs"] += 1
            try:
                q.awaitTermination()
                break
            except Exception:
                assert fail_at is not None
    return settings, batches, state


def _one_batch_load(spark, scratch, batches):
    feed = feed_df(spark, [m for b in batches for m in b])
    roster = SnapshotTable(spark, f"{scratch}/ref/roster", _empty_roster(spark))
    res = load_batch(spark, feed, roster, LIMITS, datetime(2026, 3, 30, tzinfo=timezone.utc), f"{scratch}/ref", 0)
    return spark.read.parquet(res.roster_path)


def _text(df):
    return Counter(tuple(r) for r in df.select(*L.text_columns).collect())


def test_stream_equals_batch_and_counts_each_delivery(spark, scratch):
    settings, batches, _ = _stream(spark, scratch)
    final = latest_roster(spark, f"{scratch}/checkpoint", _empty_roster(spark))
    ref = _one_batch_load(spark, scratch, batches)
    assert _text(final) == _text(ref)
    assert final.where(F.col("create_time") > F.col("update_time")).count() == 0
    counts = spark.read.parquet(f"{settings.out_root}/outcome_counts")
    non_empty = sum(1 for b in batches for m in b if m[1])
    assert counts.agg(F.sum("count")).first()[0] == non_empty
    dead = spark.read.parquet(f"{settings.out_root}/dead_letters")
    assert sorted(r.reason for r in dead.collect()) == ["envelope", "rejected"]
    assert sorted(counts.select("batch_id").distinct().toPandas()["batch_id"]) == [0, 1, 2]


def test_restart_after_failure_replays_the_batch_once(spark, scratch):
    settings, batches, state = _stream(spark, scratch, fail_at=1)
    assert state["runs"] == 4
    final = latest_roster(spark, f"{scratch}/checkpoint", _empty_roster(spark))
    ref = _one_batch_load(spark, scratch, batches)
    assert _text(final) == _text(ref)
    counts = spark.read.parquet(f"{settings.out_root}/outcome_counts")
    assert counts.agg(F.sum("count")).first()[0] == sum(1 for b in batches for m in b if m[1])
    assert final.where(F.col("id_no").isNull()).count() == 3


def test_changed_folders_keep_loaded_rows_and_replays_keep_their_folders(spark, scratch):
    batches = _messages()
    parts = _land(spark, f"{scratch}/landed", batches)
    used, fail = [], [1]

    def settings():
        used.append(len(used))
        return SinkSettings(f"{scratch}/out{len(used)}", f"{scratch}/roster{len(used)}")

    def after(batch_id):
        if batch_id in fail:
            fail.remove(batch_id)
            raise RuntimeError("made-up failure between the outputs and the commit")

    for part in parts:
        spark.read.parquet(part).write.mode("append").parquet(f"{scratch}/landing")
        for _ in range(2):
            query = ingest_stream(spark, read_messages(spark, f"{scratch}/landing", streaming=True), settings, LIMITS,
                                  f"{scratch}/checkpoint", trigger={"availableNow": True}, after_batch=after)
            try:
                query.awaitTermination()
                break
            except Exception as e:
                assert "made-up failure" in str(e)
    final = latest_roster(spark, f"{scratch}/checkpoint", _empty_roster(spark))
    assert _text(final) == _text(_one_batch_load(spark, scratch, batches))
    assert not os.path.exists(f"{scratch}/out3") and os.path.exists(f"{scratch}/out4")


def test_default_trigger_starts_on_an_empty_folder(spark, scratch):
    os.makedirs(f"{scratch}/landing")
    settings = SinkSettings(f"{scratch}/out", f"{scratch}/roster")
    query = ingest_stream(spark, read_messages(spark, f"{scratch}/landing", streaming=True), lambda: settings, LIMITS,
                          f"{scratch}/checkpoint")
    try:
        feed_df(spark, _messages()[0]).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        query.processAllAvailable()
    finally:
        query.stop()
    assert latest_roster(spark, f"{scratch}/checkpoint", _empty_roster(spark)).count() == 2


def test_folded_changes_read_the_same_and_cost_no_more(spark, scratch):
    checkpoint, before = f"{scratch}/checkpoint", _empty_roster(spark)
    parts = _land(spark, f"{scratch}/landed", _messages())
    settings, clock, seen = SinkSettings(f"{scratch}/out", f"{scratch}/roster"), _clock(), []

    def rows():
        return Counter(tuple(r) for r in latest_roster(spark, checkpoint, before).collect())

    def fold_in_between(batch_id):
        # This micro-batch isn't finished yet, so it isn't folded.
        seen.append((batch_id, fold_changes(spark, checkpoint, before)))

    for part in parts:
        spark.read.parquet(part).write.mode("append").parquet(f"{scratch}/landing")
        ingest_stream(spark, read_messages(spark, f"{scratch}/landing", streaming=True), lambda: settings, LIMITS,
                      checkpoint, trigger={"availableNow": True}, clock=clock, after_batch=fold_in_between).awaitTermination()
    assert seen == [(0, -1), (1, 0), (2, 1)]

    want = rows()
    broken = before.unionByName(before.sparkSession.range(1).select(
        *[F.raise_error(F.lit("made-up failure")).cast(t).alias(c) for c, t in before.dtypes]))
    os.rename(f"{scratch}/roster/base", f"{scratch}/roster/kept")
    with pytest.raises(Exception, match="made-up failure"):
        fold_changes(spark, checkpoint, broken)
    # What a folding leaves that was killed midway: files, but no mark of completion.
    before.write.parquet(f"{scratch}/roster/base/2-killed")
    os.remove(f"{scratch}/roster/base/2-killed/_SUCCESS")
    assert rows() == want
    assert fold_changes(spark, checkpoint, before) == 2 and rows() == want
    files = latest_roster(spark, checkpoint, before).inputFiles()
    assert files and all("/base/2-" in f for f in files)
    assert fold_changes(spark, checkpoint, before) == 2
    assert latest_roster(spark, checkpoint, before).inputFiles() == files
    assert _text(latest_roster(spark, checkpoint, before)) == _text(_one_batch_load(spark, scratch, _messages()))


def test_stream_can_stop_at_a_malformed_message(spark, scratch):
    feed_df(spark, _messages()[0]).coalesce(1).write.parquet(f"{scratch}/landing")
    settings = SinkSettings(f"{scratch}/out", f"{scratch}/roster")

    def run(on_error):
        ingest_stream(spark, read_messages(spark, f"{scratch}/landing", streaming=True), lambda: settings, LIMITS,
                      f"{scratch}/checkpoint", trigger={"availableNow": True}, on_error=on_error).awaitTermination()

    with pytest.raises(StreamingQueryException, match="message a2 is malformed: envelope"):
        run("fail")
    left = [file for _, _, files in os.walk(f"{scratch}/out") for file in files] + os.listdir(scratch)
    assert not [file for file in left if file.endswith(".parquet")] and "roster" not in left
    run("keep")
    assert latest_roster(spark, f"{scratch}/checkpoint", _empty_roster(spark)).count() == 2


def test_stream_leaves_out_landed_files_with_other_columns(spark, scratch):
    """Each file is judged alone, in a stream as in a batch; a refused one doesn't stop the others."""
    feeds = [feed_df(spark, batch) for batch in _messages()]
    changed = [feeds[0], feeds[1].drop("value"), feeds[1].withColumn("note", F.lit("x")),
               feeds[1].withColumn("received_at", F.col("received_at").cast("string")), feeds[2]]
    reports = []

    def accepted(files):
        return open_landed_files(files, MESSAGE_SCHEMA, report=lambda checked: reports.extend(tuple(r)[1:] for r in checked.collect()))

    settings = SinkSettings(f"{scratch}/out", f"{scratch}/roster")
    for feed in changed:
        feed.coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        ingest_stream(spark, landed_file_names(spark, f"{scratch}/landing"), lambda: settings, LIMITS, f"{scratch}/checkpoint",
                      trigger={"availableNow": True}, read_batch=accepted).awaitTermination()
    expected = [(None, None), ("missing", "value"), ("extra", "note"), ("type", "received_at"), (None, None)]
    assert reports == expected
    final = _text(latest_roster(spark, f"{scratch}/checkpoint", _empty_roster(spark)))
    assert final == _text(_one_batch_load(spark, scratch, [_messages()[0], _messages()[2]]))

    reports.clear()
    names = spark.read.format("binaryFile").load(f"{scratch}/landing").select("path")
    assert Counter(accepted(names).collect()) == Counter(feeds[0].unionByName(feeds[2]).collect())
    assert sorted(reports, key=str) == sorted(expected, key=str)
    with pytest.raises(SchemaMismatch):
        read_messages(spark, f"{scratch}/landing")


def test_messages_of_one_landed_file_are_parsed_by_several_tasks(spark, scratch):
    feed_df(spark, [(f"m{i}", message(seq=str(i), crew=[crew_xml(Id_No="A")]), i) for i in range(60)]).coalesce(1).write.parquet(
        f"{scratch}/landing")
    ingest_stream(spark, read_messages(spark, f"{scratch}/landing", streaming=True), lambda: SinkSettings(f"{scratch}/out"), {},
                  f"{scratch}/checkpoint", trigger={"availableNow": True}).awaitTermination()
    tagged = spark.read.parquet(f"{scratch}/out/tagged")
    assert tagged.count() == 60
    assert tagged.select(F.input_file_name()).distinct().count() > 1
