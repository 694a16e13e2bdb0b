"""Profile versions, transfers, masked copies and filled-in IDs, against brute force on made-up rosters."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from feedkeeper.layout import CREW_LAYOUT as L
from feedkeeper.operators.masking import mask_columns
from feedkeeper.plans import crew_reports, repair_jobs, upkeep_jobs
from feedkeeper.plans.tables import read_roster
from tests.helpers import feed_df, write_tables

SCHEMA = ", ".join([f"{c} string" for c in L.text_columns] + ["create_time timestamp", "update_time timestamp"])
T0 = datetime(2026, 3, 2)


def _roster(spark, rows):
    """Rows given as dicts; columns that are left out are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in L.table_columns) for r in rows], SCHEMA)


def _low_null(values):
    return tuple((v is not None, v or "") for v in values)


def _versions(rows):
    by_member = defaultdict(dict)
    for r in rows:
        number, who = r.get("messagesequenceid"), r.get("id_no")
        if who is None or number is None or not (number.isascii() and number.isdigit()):
            continue
        profile = tuple(r.get(c) for c in crew_reports.PROFILE)
        held = by_member[who].get(int(number))
        if held is None or _low_null(profile) > _low_null(held):
            by_member[who][int(number)] = profile
    out = []
    for who, profiles in by_member.items():
        runs = []
        for number in sorted(profiles):
            if runs and runs[-1][1] == profiles[number]:
                runs[-1][2] += 1
            else:
                runs.append([number, profiles[number], 1])
        for run, after in zip(runs, [*runs[1:], None]):
            out.append((who, str(run[0]), str(after[0]) if after else None, run[2], *run[1]))
    return Counter(out)


def test_profile_versions(spark):
    rng = random.Random(5)
    rows = [{"id_no": rng.choice(["A", "A", "A", "B", "", None]), "staff_name": rng.choice(["x", "x", "é", None]), "sex": rng.choice(["", None]),
             "messagesequenceid": rng.choice(["", "a1", None, "007", "0", "9" * 30, *map(str, range(60))])} for _ in range(400)]
    table = _roster(spark, rows)
    assert Counter(map(tuple, crew_reports.profile_versions(table).collect())) == _versions(rows)
    assert crew_reports.profile_versions(table.limit(0)).count() == 0


def _fewest_transfers(legs):
    return min(sum(a[1] != b[0] for a, b in zip(order, order[1:])) for order in permutations(legs))


def test_transfers(spark):
    rng = random.Random(6)
    days = {str(d): [tuple(rng.choices("ABCDEF", k=2)) for _ in range(rng.randint(1, 6))] for d in range(60)}
    days |= {"ring": [("A", "B"), ("B", "A"), ("C", "D"), ("D", "C")], "joined": [("A", "B"), ("C", "D"), ("B", "C")]}
    rows = [{"id_no": "M", "flight_date": day, "flight_id": str(i), "mm_leg_id": "1", "departure_airport": a, "arrival_airport": b}
            for day, legs in days.items() for i, (a, b) in enumerate(legs)]
    rows += [rows[0], rows[0] | {"departure_airport": None}, rows[0] | {"flight_date": None}]
    want = {(day, len(legs), _fewest_transfers(legs)) for day, legs in days.items()}
    got = [(r.flight_date, r.legs, r.transfers) for r in crew_reports.transfers_needed(_roster(spark, rows)).collect()]
    assert sorted(got) == sorted(w for w in want if w[2] > 0)
    assert crew_reports.transfers_needed(_roster(spark, rows).limit(0)).count() == 0


def test_transfers_of_a_day_with_dozens_of_legs(spark):
    there = [(str(i), str(i + 1)) for i in range(50)]
    rows = [{"id_no": "M", "flight_date": "d", "flight_id": a, "mm_leg_id": "1", "departure_airport": a, "arrival_airport": b}
            for a, b in there if a != "20"]
    assert [(r.legs, r.transfers) for r in crew_reports.transfers_needed(_roster(spark, rows)).collect()] == [(49, 1)]


def test_masked_copy_keeps_counts_and_joins(spark, small_tables):
    roster = read_roster(spark, small_tables)
    odd = _roster(spark, [{"staff_name": v, "id_no": v, "post": "p"} for v in ["", " ", "é", "é", "E", None, None]])
    for table in (roster, odd, odd.limit(0)):
        masked = mask_columns(table, upkeep_jobs.PERSONAL, "made up for the test")
        assert masked.schema == table.schema and masked.count() == table.count()
        plain = [c for c in table.columns if c not in upkeep_jobs.PERSONAL]
        assert masked.select(plain).exceptAll(table.select(plain)).isEmpty()
        for columns in (["id_no"], ["staff_name", "post"], ["staff_name", "eng_name", "id_no", "p_code"]):
            assert masked.select(columns).distinct().count() == table.select(columns).distinct().count()
        for c in upkeep_jobs.PERSONAL:
            assert masked.where(f"{c} IS NULL").count() == table.where(f"{c} IS NULL").count()
            assert masked.select(c).dropna().intersect(table.select(c)).isEmpty()


def test_masks_depend_on_the_secret_and_plans_do_not_show_it(spark):
    table = _roster(spark, [{"id_no": "A"}, {"id_no": "B"}])

    def ids(secret, rows=table):
        masked = mask_columns(rows, ["id_no"], secret)
        assert "s3cret" not in masked._jdf.queryExecution().toString()
        return [r.id_no for r in masked.collect()]

    assert ids("s3cret one") == ids("s3cret one") != ids("s3cret two")
    assert ids("s3cret one", table.where("id_no = 'B'")) == ids("s3cret one")[1:]
    assert ids(None) != ids(None)
    with pytest.raises(ValueError):
        ids("")


def _repaired(rows):
    ids = defaultdict(set)
    for r in rows:
        if r.get("staff_code") is not None and r.get("id_no") is not None:
            ids[r["staff_code"]].add(r["id_no"])
    full = []
    for r in rows:
        found = ids.get(r.get("staff_code"), ())
        fill = r.get("id_no") is None and len(found) == 1
        full.append((r | {"id_no": next(iter(found))} if fill else r, fill))
    groups, out = defaultdict(list), []
    keys = {tuple(r.get(k) for k in L.key) for r, fill in full if fill}
    for r, fill in full:
        key = tuple(r.get(k) for k in L.key)
        if None not in key and key in keys:
            groups[key].append((r, fill))
        else:
            out.append((*[r.get(c) for c in L.table_columns], fill))
    for group in groups.values():
        last = max((r for r, _ in group), key=lambda r: (r["update_time"], _low_null(r.get(c) for c in L.text_columns)))
        out.append((*[last.get(c) for c in L.text_columns], min(r["create_time"] for r, _ in group), last["update_time"],
                    any(fill for _, fill in group)))
    return Counter(out)


def test_missing_ids(spark, scratch):
    rng = random.Random(7)
    rows = []
    for _ in range(300):
        staff = rng.choice(["s1", "s2", "s3", "", None])
        rows.append({"messagesequenceid": rng.choice(["1", "2", None]), "flight_id": rng.choice("FG"), "mm_leg_id": "1", "staff_code": staff,
                     "id_no": rng.choice([None, {"s1": "A", "s2": "B", "": "C"}.get(staff, rng.choice("AX"))]), "post": rng.choice(["p", "q", None]),
                     "create_time": T0 + timedelta(days=rng.randint(0, 3)), "update_time": T0 + timedelta(days=rng.randint(4, 6))})
    table = _roster(spark, rows)
    folder = write_tables(spark, scratch, feed_df(spark, []), table.collect())
    assert Counter(map(tuple, repair_jobs.roster_missing_id_repair(spark, folder).collect())) == _repaired(rows)
    assert repair_jobs.with_missing_ids(table.limit(0)).count() == 0
    assert repair_jobs.with_missing_ids(table.withColumn("staff_code", F.lit(None).cast("string"))).where("filled").count() == 0
