"""Loading one received day at a time equals one load of everything."""

from __future__ import annotations

from collections import Counter

from feedkeeper.layout import CREW_LAYOUT as L
from feedkeeper.plans import load_jobs
from tests.helpers import T0, crew_xml, feed_df, message, write_tables

DAY = 86400


def test_daily_load_report_and_final_roster(spark, scratch):
    msgs = [
        ("a", message(seq="1", crew=[crew_xml(Id_No="A", Post="p"), crew_xml(Post="n")]), 10),
        ("b", message(seq="1", crew=[crew_xml(Id_No="A", Post="q")]), DAY + 10),
        ("c", message(seq="2", crew=[crew_xml(Id_No="A", Post="toolong")]), DAY + 20),
        ("d", message(seq="3", crew=[crew_xml(Id_No="B")]), 2 * DAY + 5),
        ("d", message(seq="3", crew=[crew_xml(Id_No="B")]), 2 * DAY + 5),
        ("e", b"", 3 * DAY),
    ]
    folder = write_tables(spark, f"{scratch}/t", feed_df(spark, msgs), limits=[("POST", 4, False)])
    report, roster = load_jobs.daily_load(spark, folder)
    got = [tuple(r)[1:] for r in report.orderBy("load_date").collect()]
    # accepted, rejected, inserted, updated
    assert got == [(1, 0, 2, 0), (1, 1, 0, 1), (2, 0, 1, 0)]
    final = Counter(tuple(r) for r in roster.latest().select(*L.text_columns).collect())
    once = Counter(tuple(r) for r in load_jobs.crew_feed_batch_load(spark, folder).select(*L.text_columns).collect())
    assert final == once


def test_days_write_their_changes_and_count_repeated_roster_rows(spark, scratch):
    """A day writes its own rows, not the whole roster; a key that the roster holds twice is two updated rows."""
    values = dict(messagesequenceid="1", flight_id="F1", mm_leg_id="1", id_no="A", create_time=T0, update_time=T0)
    stored = [tuple({**values, "post": post, "id_no": member}.get(c) for c in L.table_columns)
              for post, member in (("x", "A"), ("y", "A"), *(("z", f"other{i}") for i in range(50)))]
    msgs = [(f"m{day}", message(seq="1", crew=[crew_xml(Id_No="A", Post=f"p{day}"), crew_xml(Id_No="B")]), day * DAY)
            for day in range(3)]
    folder = write_tables(spark, f"{scratch}/t", feed_df(spark, msgs), stored)
    report, roster = load_jobs.daily_load(spark, folder)
    assert [tuple(r)[3:] for r in report.orderBy("load_date").collect()] == [(1, 2), (0, 3), (0, 3)]
    assert [spark.read.parquet(f"{roster.path}/changes/batch_id={i}").count() for i in range(3)] == [2, 2, 2]
    assert len(roster.completed()) == 1
    assert sorted(r.post for r in roster.latest().where("id_no = 'A'").collect()) == ["p2", "p2"]
