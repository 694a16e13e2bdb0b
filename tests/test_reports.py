"""Feed and roster reports on small made-up tables, against brute force."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from feedkeeper.layout import CREW_LAYOUT as L
from feedkeeper.plans import feed_jobs, load_jobs, roster_reports
from tests.helpers import crew_xml, feed_df, message, write_tables

OLD = datetime(2026, 2, 1, tzinfo=timezone.utc)


def _r(**v):
    row = {c: None for c in L.text_columns}
    row.update(v)
    return tuple(row[c] for c in L.text_columns) + (OLD, OLD)


def _tables(spark, scratch, msgs, roster=(), limits=()):
    return write_tables(spark, f"{scratch}/t", feed_df(spark, msgs), roster, limits)


def test_out_of_order_revisions(spark, scratch):
    msgs = [
        ("a", message(seq="10", flight="F", leg="1"), 0),
        ("b", message(seq="12", flight="F", leg="1"), 10),
        ("c", message(seq="011", flight="F", leg="1"), 20),      # 11 < 12 seen earlier
        ("d", message(seq="9", flight="F", leg="1"), 10),        # same instant as 12: not earlier
        ("e", message(seq="5", flight="F", leg="2"), 3600 * 30),  # other leg
        ("f", message(seq="4", flight="F", leg="2"), 3600 * 31),  # later bucket, after 5
        ("g", message(seq="x7", flight="F", leg="1"), 50),
        ("h", message(seq="5", flight="H", leg="1"), 0),
        ("i", message(seq="005", flight="H", leg="1"), 5),       # same number, other text: in order
    ]
    d = _tables(spark, scratch, msgs)
    got = {r.message_id: r.newest_seen for r in feed_jobs.out_of_order_revisions(spark, d).collect()}
    assert got == {"c": "12", "d": "10", "f": "5"}


def test_latest_roster_and_revision_changes(spark):
    rows = [_r(messagesequenceid=s, flight_id="F", mm_leg_id="1", id_no=i, staff_name=i.lower())
            for s, ids in (("9", "AB"), ("10", "BC"), ("010", "C"), ("11", "")) for i in ids]
    rows += [_r(messagesequenceid="3", flight_id="G", mm_leg_id="1", id_no="A"),
             _r(messagesequenceid="x", flight_id="G", mm_leg_id="1", id_no="Q")]
    schema = ", ".join(f"{c} string" for c in L.text_columns) + ", create_time timestamp, update_time timestamp"
    roster = spark.createDataFrame(rows, schema)
    latest = sorted((r.flight_id, r.id_no, r.messagesequenceid) for r in load_jobs.latest_roster(roster).collect())
    assert latest == [("F", "B", "10"), ("F", "C", "10"), ("G", "A", "3")]
    changes = sorted(tuple(r) for r in load_jobs.revision_changes(roster).select(
        "flight_id", "messagesequenceid", "id_no", "change").collect())
    assert ("F", "9", "A", "added") in changes and ("F", "9", "B", "added") in changes
    assert ("G", "3", "A", "added") in changes
    assert all(c[1] != "x" for c in changes)


def test_roster_reports(spark):
    rows = [
        _r(messagesequenceid="1", flight_id="F", mm_leg_id="1", id_no="A", staff_name="n1", flight_date="2026-03-01"),
        _r(messagesequenceid="2", flight_id="F", mm_leg_id="2", id_no="A", staff_name="n2", flight_date="20260302"),
        _r(messagesequenceid="2", flight_id="F", mm_leg_id=None, id_no="A", staff_name="n1", flight_date="2026-02-28"),
        _r(messagesequenceid="3", flight_id="G", mm_leg_id="1", id_no=None, post="p"),
        _r(messagesequenceid="3", flight_id="G", mm_leg_id="1", id_no=None, post="p"),
        _r(messagesequenceid="3", flight_id="G", mm_leg_id="1", id_no=None, post="q"),
    ]
    schema = ", ".join(f"{c} string" for c in L.text_columns) + ", create_time timestamp, update_time timestamp"
    roster = spark.createDataFrame(rows, schema)
    h = roster_reports.member_history(roster).collect()
    assert len(h) == 1
    a = h[0]
    assert (a.messages, a.legs, str(a.first_date), str(a.last_date), a.staff_names) == (
        2, 2, "2026-02-28", "2026-03-01", ["n1", "n2"])
    groups = {(r.messagesequenceid, r.mm_leg_id): r.rows for r in roster_reports.null_key_groups(roster).collect()}
    assert groups == {("2", None): 1, ("3", "1"): 3}
    assert roster_reports.null_key_compaction(roster).count() == 2 + 1 + 2
    prof = {r.column_name: r for r in roster_reports.field_profile(roster).collect()}
    assert len(prof) == 41
    assert (prof["id_no"].rows, prof["id_no"].nulls, prof["id_no"].distinct_values, prof["id_no"].max_length) == (6, 3, 1, 1)
    assert prof["ac_type"].max_length is None
    hot = roster_reports.hot_legs(roster).collect()
    assert [(r.flight_id, r.rows, r.legs) for r in hot] == [("F", 3, 2), ("G", 3, 1)]
    assert abs(hot[0].share - 0.5) < 1e-12


def test_feed_reports(spark, scratch):
    good = message(seq="1", crew=[crew_xml(Id_No="A", Rank_No="S004", Rank_Name="航班任务搭机", Fjs_Order="0"),
                                  crew_xml(Id_No="B", Rank_No="S004", Rank_Name="航班任务搭机", Fjs_Order="00")],
                   header_extra="<SendDateTime>2026-03-01 23:59:00</SendDateTime>")
    msgs = [("a", good, 0, "q1"), ("a", good, 0, "q1"), ("b", good, 7, "q2"), ("c", b"", 8, "q2"),
            ("d", "<M>x</M>", 9, "q2"), ("e", bytes([0x41, 0xFF]), 10, "q1")]
    d = _tables(spark, scratch, msgs, limits=[(" id_NO ", 0, False)])
    health = {(r.source): tuple(r)[2:] for r in feed_jobs.feed_health_daily(spark, d).collect()}
    # deliveries, empty, envelope, xml, rejected, loaded, warnings
    assert health == {"q1": (3, 0, 1, 0, 2, 0, 0), "q2": (3, 1, 1, 0, 1, 0, 0)}
    dup = feed_jobs.duplicate_landings(spark, d).collect()
    assert [(r.message_id, r.copies) for r in dup] == [("a", 2)]
    red = feed_jobs.redelivered_messages(spark, d).collect()
    assert [(r.messagesequenceid, r.deliveries, r.variants) for r in red] == [("1", 2, 1)]
    ride = feed_jobs.ride_along_drops(spark, d).collect()
    assert [(r.entries, r.dropped, r.near_miss) for r in ride] == [(4, 2, 2)]
    mix = {(r.messagetype): r.messages for r in feed_jobs.message_type_mix(spark, d).collect()}
    assert mix == {"ADD": 3}
    lat = {r.message_id: r.lag_seconds for r in feed_jobs.delivery_latency(spark, d).collect()}
    assert lat == {"a": 60.0, "b": 67.0}
    rep = {r.message_id: r.replacements for r in feed_jobs.replacement_char_messages(spark, d).collect()}
    assert rep == {"e": 1}
    viol = {r.column_name: (r.too_long, r.missing, r.longest, r.messages)
            for r in feed_jobs.limit_violations(spark, d).collect()}
    assert viol == {"id_no": (2, 0, 1, 2)}
