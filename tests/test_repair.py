"""Repairs of a loaded roster, compared with loads of messages that needed none."""

from __future__ import annotations

from collections import Counter

from feedkeeper.layout import CREW_LAYOUT as L
from feedkeeper.plans import load_jobs, repair_jobs
from feedkeeper.sinks.store import new_run_dir
from tests.helpers import crew_xml, feed_df, message, write_tables

RIDE_ALONG = {"Rank_No": "S004", "Rank_Name": "航班任务搭机", "Fjs_Order": "0"}


def _rows(df, *columns):
    return Counter(tuple(r) for r in df.select(*(columns or L.text_columns)).collect())


def test_corrected_messages_equal_a_load_in_the_right_character_set(spark, scratch):
    msgs = [
        ("a", message(seq="1", crew=[crew_xml(Id_No="A", Staff_Name="李雷"), crew_xml(Staff_Name="韩梅梅")]), 1),
        ("b", message(seq="2", crew=[crew_xml(Id_No="B", Staff_Name="王"), crew_xml(Id_No="R", **RIDE_ALONG)]), 2),
        ("c", message(seq="1", crew=[crew_xml(Id_No="A", Staff_Name="later copy")]), 3),
        # Four characters are too long as read in UTF-8, where each is two or more marks.
        ("d", message(seq="3", crew=[crew_xml(Id_No="名名名名", Staff_Name="赵钱孙李")]), 4),
        ("e", message(seq="1", crew=[crew_xml(Staff_Name="韩梅梅")]), 5),
        ("f", message(seq="9", crew=[crew_xml(Id_No="F", Staff_Name="untouched")]), 6),
    ]
    msgs.append(msgs[0])
    limits = [("STAFF_NAME", 12, False), ("ID_NO", 5, False)]
    garbled = [(i, text.encode("gb18030") if i in "abd" else text, at) for i, text, at in msgs]
    garbled.append(("g", b"\xff\xff" + message(seq="8", crew=[crew_xml(Id_No="G")]).encode(), 7))
    clean = [*msgs, garbled[-1]]
    wrong = write_tables(spark, f"{scratch}/wrong", feed_df(spark, garbled), limits=limits)
    right = write_tables(spark, f"{scratch}/right", feed_df(spark, clean), limits=limits)
    want = _rows(load_jobs.crew_feed_batch_load(spark, right))
    assert _rows(load_jobs.crew_feed_batch_load(spark, wrong)) != want
    assert _rows(repair_jobs.garbled_message_repair(spark, wrong)) == want


def test_dead_letters_are_delivered_again_once_the_limits_allow_them(spark, scratch):
    msgs = [
        ("a", message(seq="1", crew=[crew_xml(Id_No="A", Post="toolong"), crew_xml(Post="toolong")]), 1),
        ("a", message(seq="1", crew=[crew_xml(Id_No="A", Post="toolong"), crew_xml(Post="toolong")]), 1),
        ("b", message(seq="1", crew=[crew_xml(Id_No="A", Post="ok")]), 2),
        ("c", message(seq="2", crew=[crew_xml(Id_No="C", Post="ok")]), 3),
        ("d", "<Msg>no envelope</Msg>", 4),
        ("e", message(seq="3", crew=[crew_xml(Id_No="E", Post="toolong", Sex="")]), 5),
    ]
    folder = write_tables(spark, f"{scratch}/t", feed_df(spark, msgs), limits=[("POST", 4, False), ("SEX", None, False)])
    after = repair_jobs.dead_letter_replay(spark, folder)
    assert _rows(after, "messagesequenceid", "id_no", "post") == {
        ("1", "A", "toolong"): 1, ("1", None, "toolong"): 2, ("2", "C", "ok"): 1, ("3", "E", "toolong"): 1}

    roster, load = load_jobs.load_feed(spark, folder, out_root=new_run_dir(spark, "replay"))
    _, left = repair_jobs.replay_dead_letters(
        spark, spark.read.parquet(load.dead_letters_path), roster, {}, load_jobs.LOAD_TIME, roster.path.rsplit("/", 1)[0], 1)
    assert [(r.message_id, r.reason, r.text) for r in spark.read.parquet(left).collect()] == [("d", "envelope", msgs[4][1])]
