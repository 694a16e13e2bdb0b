"""The jobs whose answer SQL can state, against that SQL run in DuckDB."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime, timezone

import duckdb
import pytest

from feedkeeper.plans import feed_jobs, roster_reports
from feedkeeper.plans.reference_sql import reference_names, reference_sql

JOBS = {
    "crew_feed_read": feed_jobs.crew_feed_read,
    "union_sources": feed_jobs.union_sources_job,
    "drop_empty_messages": feed_jobs.drop_empty_messages_job,
    "duplicate_landings": feed_jobs.duplicate_landings,
    "roster_null_key_groups": roster_reports.roster_null_key_groups,
    "roster_null_key_compaction": roster_reports.roster_null_key_compaction,
    "roster_field_profile": roster_reports.roster_field_profile,
    "hot_leg_skew_report": roster_reports.hot_leg_skew_report,
    "crew_member_history": roster_reports.crew_member_history,
}


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, date):
        return ("d", v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 12) if not math.isnan(v) else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("crew_feed", "crew_roster", "column_limits"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def test_every_sql_file_has_a_job():
    assert set(reference_names()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_equals_reference_sql(spark, data_root, name, scale):
    folder = str(data_root / scale)
    got = Counter(tuple(_norm(v) for v in r) for r in JOBS[name](spark, folder).collect())
    want = Counter(tuple(_norm(v) for v in r) for r in _duck(folder, reference_sql(name)))
    assert got == want
