"""The jobs on the shared test tables against the plain-Python model."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from feedkeeper.layout import CREW_LAYOUT as L
from feedkeeper.operators.atomic import ColumnLimit
from feedkeeper.plans import feed_jobs, load_jobs
from tests import model


def _limits(tables):
    t = pq.read_table(f"{tables}/column_limits.parquet").to_pylist()
    out = {}
    for r in t:
        name = r["column_name"].strip().lower()
        if name in L.text_columns:
            mx = r["max_length"]
            out[name] = ColumnLimit(None if mx is None else int(mx), bool(r["not_null"]))
    return out


@pytest.fixture(scope="module")
def feed(tables):
    return pq.read_table(f"{tables}/crew_feed.parquet").to_pylist()


@pytest.fixture(scope="module")
def assessed(feed, tables):
    lim = _limits(tables)
    out = {}
    for d in feed:
        if d["value"]:
            out[d["message_id"]] = model.assess(d["value"], lim)
    return out


def test_crew_rows_preview(spark, tables, assessed):
    got = Counter(tuple(r) for r in feed_jobs.crew_rows_preview(spark, tables).collect())
    want = Counter()
    for mid, (_, _, _, _, parsed, rows) in assessed.items():
        for pos, r in rows:
            want[(mid, pos, *[r[c] for c in L.text_columns])] += 1
    assert got == want


def test_atomic_messages(spark, tables, assessed):
    got = {r.message_id: (r.status, r.reason) for r in feed_jobs.atomic_messages_job(spark, tables).collect()}
    want = {mid: (j[0], j[1]) for mid, j in assessed.items()}
    assert got == want
    assert {"envelope", "xml", "rejected"} <= {r for _, r in want.values()}


def test_check_envelope(spark, tables, assessed):
    got = {r.message_id: (r.payload, r.envelope_ok) for r in feed_jobs.check_envelope_job(spark, tables).collect()}
    assert got == {mid: (j[2], j[3]) for mid, j in assessed.items()}


def test_outcome_counts_cover_every_delivery(spark, tables, feed):
    rows = feed_jobs.batch_outcome_counts(spark, tables).collect()
    assert sum(r["count"] for r in rows) == sum(1 for d in feed if d["value"])
    assert len({(r.batch_start, r.status) for r in rows}) == len(rows)


def _instant(v):
    """Timestamps as UTC epoch microseconds, whether naive (session UTC) or aware."""
    from datetime import datetime, timezone

    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return round(v.timestamp() * 1_000_000)
    return v


def _row(r, cols):
    return tuple(_instant(r[c]) for c in cols)


def test_batch_load_matches_row_by_row_model(spark, tables, feed):
    target = pq.read_table(f"{tables}/crew_roster.parquet").to_pylist()
    now = load_jobs.LOAD_TIME
    want = model.load(target, feed, _limits(tables), now)
    cols = L.table_columns
    got = Counter(_row(r, cols) for r in load_jobs.crew_feed_batch_load(spark, tables).collect())
    norm = Counter(_row(r, cols) for r in want)
    assert sum(got.values()) == sum(norm.values())
    assert got == norm


def test_dead_letters(spark, tables, feed, assessed):
    got = Counter((r.message_id, r.reason, r.text) for r in feed_jobs.dead_letter_quarantine(spark, tables).collect())
    want = Counter()
    for d in feed:
        if not d["value"]:
            continue
        status, reason, payload, *_ = assessed[d["message_id"]]
        if status == -1:
            text = payload if payload is not None else d["value"].decode("utf-8", "replace")
            want[(d["message_id"], reason, text)] += 1
    assert got == want
