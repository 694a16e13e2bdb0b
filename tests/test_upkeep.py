"""Roster upkeep and the reports on loaded rosters, against brute force."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

import pytest

from feedkeeper.layout import CREW_LAYOUT as L
from feedkeeper.plans import feed_jobs, load_jobs, roster_reports, upkeep_jobs
from feedkeeper.plans.tables import read_roster
from tests import model
from tests.helpers import crew_xml, feed_df, message, write_tables
from tests.test_reports import _r

DATE = "<Flight_Date>2026-03-02</Flight_Date>"


def _member(who, **more):
    return crew_xml(Id_No=who, Staff_Name=f"name {who}", **more)


MESSAGES = [
    ("a", message(seq="10", crew=[_member("A"), _member("B")], extra_flight=DATE), 0),
    ("b", message(seq="10", crew=[_member("B", Post="new")], extra_flight=DATE), 60),
    ("c", message(seq="12", crew=[_member("B"), _member("")], extra_flight=DATE), 90),
    ("c", message(seq="12", crew=[_member("B"), _member("")], extra_flight=DATE), 90),
    ("d", message(seq="5", flight="G", crew=[_member("B")], extra_flight=DATE), 95),
    ("e", message(seq="7", crew=[]), 99),
    ("f", "<M>no envelope</M>", 100),
]
ROSTER = [
    _r(messagesequenceid="7", flight_id="F1", mm_leg_id="1", id_no="Z"),
    _r(messagesequenceid="7", flight_id="F1", mm_leg_id="1", id_no="Z"),
    _r(messagesequenceid="007", flight_id="F1", mm_leg_id="1", id_no=None),
    _r(messagesequenceid="9", flight_id="F1", mm_leg_id="1", id_no="Y"),
    _r(messagesequenceid="11\n", flight_id="F1", mm_leg_id="1", id_no="Y"),
    _r(messagesequenceid="20", flight_id="F1", mm_leg_id="1", id_no=None),
    _r(messagesequenceid="1", flight_id="F1", mm_leg_id=None, id_no="Y"),
    _r(messagesequenceid="10", flight_id="F1", mm_leg_id="1", id_no="A", post="old"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("upkeep")), feed_df(spark, MESSAGES), ROSTER)


def _loaded(now, rows=None):
    if rows is None:
        rows = [dict(zip(L.table_columns, r)) for r in ROSTER]
    feed = [{"message_id": m, "value": v.encode(), "received_at": s} for m, v, s in MESSAGES]
    return model.load(rows, feed, {}, now)


def _text_and_times(rows, times):
    return Counter((*[r[c] for c in L.text_columns], *[times.get(r[c], "old") for c in ("create_time", "update_time")])
                   for r in rows)


def test_missing_numbers(spark, folder):
    got = sorted(map(tuple, upkeep_jobs.missing_message_ranges(spark, folder).collect()))
    assert got == [(2, 4, 3), (6, 6, 1), (8, 8, 1), (11, 11, 1), (13, 19, 7)]


def test_missing_numbers_over_many_partitions(spark):
    seen = {n * n % 100_003 for n in range(3000)} | {10**18 - 1}
    numbers = spark.createDataFrame([(n,) for n in seen] * 2, "n long")
    ordered = sorted(seen)
    want = [(a + 1, b - 1, b - a - 1) for a, b in zip(ordered, ordered[1:]) if b > a + 1]
    assert sorted(map(tuple, upkeep_jobs.missing_ranges(numbers).collect())) == want
    assert upkeep_jobs.missing_ranges(numbers.limit(0)).count() == 0


def test_superseded_messages_are_archived(spark, folder):
    rows = upkeep_jobs.superseded_roster_archive(spark, folder)
    assert rows.columns == [*L.table_columns, "archived"]
    got = Counter((r.messagesequenceid, r.id_no, r.archived) for r in rows.collect())
    assert got == Counter([("7", "Z", True), ("7", "Z", True), ("007", None, True), ("9", "Y", True), ("11\n", "Y", False),
                           ("20", None, False), ("1", "Y", False), ("10", "A", False)])
    rest = rows.where("NOT archived").drop("archived")
    assert upkeep_jobs.mark_superseded(rest).where("archived").count() == 0


def test_leftovers_of_resent_messages(spark, folder):
    got = sorted((r.messagesequenceid, r.id_no, r.message_id) for r in
                 upkeep_jobs.resent_message_leftovers(spark, folder).collect())
    assert got == [("10", "A", "b"), ("7", "Z", "e")]


def test_batch_loaded_twice(spark, folder):
    first, second = load_jobs.LOAD_TIME, load_jobs.LOAD_TIME + timedelta(hours=1)
    want = _text_and_times(_loaded(second, _loaded(first)), {first: "first", second: "second"})
    stamps = {t.replace(tzinfo=None): n for t, n in ((first, "first"), (second, "second"))}
    assert _text_and_times(load_jobs.crew_batch_rerun(spark, folder).collect(), stamps) == want


def test_rows_changed_by_a_load(spark, folder):
    got = sorted((r.messagesequenceid, r.flight_id, r.id_no or "", r.change, "post" in r.changed)
                 for r in load_jobs.roster_snapshot_diff(spark, folder).collect())
    assert got == [("10", "F1", "A", "updated", True), ("10", "F1", "B", "inserted", False),
                   ("12", "F1", "", "inserted", False), ("12", "F1", "", "inserted", False),
                   ("12", "F1", "B", "inserted", False), ("5", "G", "B", "inserted", False)]


def test_duty_days_and_removed_members(spark, folder):
    assert [tuple(r) for r in load_jobs.crew_duty_days(spark, folder).collect()] == [("B", "2026-03-02", 2)]
    changes = {(r.messagesequenceid, r.id_no, r.change) for r in load_jobs.roster_revision_changes(spark, folder).collect()}
    assert changes == {("7", "Z", "added"), ("9", "Y", "added"), ("9", "Z", "removed"), ("10", "A", "added"),
                       ("10", "B", "added"), ("10", "Y", "removed"), ("12", "A", "removed"), ("5", "B", "added")}


def test_estimates_are_near_exact_figures(spark, small_tables):
    people = {}
    for r in read_roster(spark, small_tables).select("flight_date", "id_no").collect():
        if r.flight_date is not None and r.id_no is not None:
            people.setdefault(r.flight_date, set()).add(r.id_no)
    exact = {day: len(ids) for day, ids in people.items()}
    got = {r.flight_date: r.approx_crew for r in roster_reports.approx_distinct_crew_daily(spark, small_tables).collect()}
    assert got.keys() == exact.keys()
    assert sum(abs(got[d] - n) <= 0.05 * n for d, n in exact.items()) >= 0.95 * len(exact)
    lags = {}
    for r in feed_jobs._latency(spark, small_tables).where("lag_seconds IS NOT NULL").collect():
        lags.setdefault(r.source, []).append(r.lag_seconds)
    for r in feed_jobs.approx_latency_quantiles(spark, small_tables).collect():
        known = sorted(lags.pop(r.source))
        for share, value in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert sum(x < value for x in known) <= share * len(known) + 1
            assert sum(x <= value for x in known) >= share * len(known) - 1
    assert not lags
