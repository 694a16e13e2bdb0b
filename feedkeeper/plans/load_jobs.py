"""Jobs that load the feed into the roster table, and reports on the loaded roster.

Loads write their outputs (roster snapshot, tagged messages, dead letters,
outcome counts) to a fresh folder under the shared root and return the new
roster read back from what was written.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedkeeper.functions import text as tx
from feedkeeper.layout import CREW_LAYOUT
from feedkeeper.operators.merge import full_key, last_write_wins, merge_action_counts, merge_actions_by_batch, merge_upsert
from feedkeeper.plans.load import latest_writes, load_batch, tag_messages
from feedkeeper.plans.stage import accepted_rows
from feedkeeper.plans.tables import read_feed, read_limits, read_roster
from feedkeeper.sinks.outcomes import dead_letters
from feedkeeper.sinks.store import SnapshotTable, new_run_dir, write_batch_output
from feedkeeper.streaming.roster import with_changes

LAYOUT = CREW_LAYOUT
LOAD_TIME = datetime(2026, 3, 30, 0, 0, 0, tzinfo=timezone.utc)


def load_feed(spark: SparkSession, tables_dir: str, now: datetime = LOAD_TIME,
              out_root: str | None = None, batch_id: int = 0, roster: SnapshotTable | None = None):
    """Load the whole feed as one batch; returns the roster table and the batch result."""
    out_root = out_root or new_run_dir(spark, "batch_load")
    roster = roster or SnapshotTable(spark, f"{out_root}/roster", read_roster(spark, tables_dir))
    result = load_batch(spark, read_feed(spark, tables_dir, spread=True), roster, read_limits(spark, tables_dir),
                        now, out_root, batch_id, LAYOUT)
    return roster, result


def crew_feed_batch_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill: the whole feed merged into the roster as one batch; the new roster."""
    _, result = load_feed(spark, tables_dir)
    return spark.read.parquet(result.roster_path)


def crew_batch_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same batch loaded twice, as by a retried job (second run one hour later).

    Full-key rows end as after one load with a later update time; rows with a
    NULL key part are inserted by both runs.
    """
    roster, _ = load_feed(spark, tables_dir, LOAD_TIME, batch_id=0)
    out_root = roster.path.rsplit("/", 1)[0]
    _, second = load_feed(spark, tables_dir, LOAD_TIME + timedelta(hours=1), out_root, 1, roster)
    return spark.read.parquet(second.roster_path)


def crew_feed_daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load one received day at a time in day order; per day: outcomes, inserts, updates."""
    return daily_load(spark, tables_dir)[0]


def daily_load(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, SnapshotTable]:
    """The daily load; its per-day report and the roster table it wrote.

    The whole feed is tagged once (parse and acceptance do not depend on the
    roster) into a table partitioned by received date. Each day is then a batch
    whose last writes are added to the roster table as that day's changes, so a
    day costs what its messages cost, however large the roster is. After the last
    day the changes are merged into one new roster. The day list is the distinct
    received dates, one row per calendar day, read to the driver to order the
    batches.
    """
    # Spark chooses the number of parts here, as each of them writes a file for every day.
    feed = read_feed(spark, tables_dir).repartition("message_id")
    limits = read_limits(spark, tables_dir)
    out_root = new_run_dir(spark, "daily_load")
    before = read_roster(spark, tables_dir)
    roster = SnapshotTable(spark, f"{out_root}/roster", before)
    tagged_path = f"{out_root}/tagged"
    (tag_messages(feed, limits, LAYOUT).withColumn("load_date", tx.utc_date("received_at"))
     .write.mode("overwrite").partitionBy("load_date").parquet(tagged_path))
    tagged = spark.read.parquet(tagged_path)
    write_batch_output(dead_letters(tagged), out_root, "dead_letters", 0)
    outcomes = tagged.groupBy("load_date").agg(
        F.sum((F.col("status") == 1).cast("long")).alias("accepted"),
        F.sum((F.col("status") == -1).cast("long")).alias("rejected"),
    )
    days = sorted(outcomes.collect(), key=lambda r: r["load_date"])
    for i, row in enumerate(days):
        day = tagged.where(F.col("load_date") == F.lit(row["load_date"]))
        rows = last_write_wins(accepted_rows(day, LAYOUT), LAYOUT).withColumn("written_at", F.lit(LOAD_TIME).cast("timestamp"))
        write_batch_output(rows, roster.path, "changes", i)
    actions = {}
    if days:
        changes = spark.read.parquet(f"{roster.path}/changes")
        actions = {r["batch_id"]: r for r in merge_actions_by_batch(before, changes, LAYOUT).collect()}
        roster.write(len(days) - 1, with_changes(spark, {0: {"roster_path": roster.path}}, before, -1, len(days) - 1, LAYOUT))
    stats = [(row["load_date"], row["accepted"], row["rejected"],
              *((actions[i]["inserted"], actions[i]["updated"]) if i in actions else (0, 0))) for i, row in enumerate(days)]
    report = spark.createDataFrame(
        stats, "load_date date, accepted bigint, rejected bigint, inserted bigint, updated bigint"
    )
    return report, roster


def tagged_feed(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> tuple[DataFrame, str]:
    """The whole feed tagged with outcomes, written once to a run folder and read back."""
    out_root = out_root or new_run_dir(spark, "tagged")
    tagged = tag_messages(read_feed(spark, tables_dir, spread=True), read_limits(spark, tables_dir), LAYOUT)
    return spark.read.parquet(write_batch_output(tagged, out_root, "tagged", 0)), out_root


def last_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole feed's accepted rows reduced to the last write per roster key."""
    tagged, out_root = tagged_feed(spark, tables_dir)
    return latest_writes(spark, tagged, out_root, 0, LAYOUT)


def merged_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The roster after upserting the whole feed's last writes as one batch (nothing else written)."""
    return merge_upsert(read_roster(spark, tables_dir), last_writes(spark, tables_dir), LOAD_TIME, LAYOUT)


def merge_action_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Before loading: batch rows that would update roster rows, rows that would insert."""
    return merge_action_counts(read_roster(spark, tables_dir), last_writes(spark, tables_dir), LAYOUT)


def roster_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows a load inserted or updated, with the non-key columns whose values changed."""
    before = read_roster(spark, tables_dir)
    _, result = load_feed(spark, tables_dir)
    after = spark.read.parquet(result.roster_path)
    keys = list(LAYOUT.key)
    non_key = LAYOUT.non_key_columns
    a_full = after.where(full_key(LAYOUT))
    # Rows that share a key are updated to the same values; each is matched with the row it was.
    first = F.row_number().over(Window.partitionBy(*keys, "create_time").orderBy("update_time", *non_key))
    a_full = a_full.withColumn("_nth", first)
    b = before.where(full_key(LAYOUT)).withColumn("_nth", first).select(
        *keys, "create_time", "_nth", *[F.col(c).alias(f"b_{c}") for c in non_key + ["update_time"]],
        F.lit(True).alias("_b")
    )
    j = a_full.join(b, [*keys, "create_time", "_nth"], "left")
    changed = F.array_sort(F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"b_{c}")), F.lit(c)) for c in non_key
    ])))
    full = j.where(F.col("_b").isNull() | (F.col("update_time") != F.col("b_update_time"))).select(
        *keys,
        F.when(F.col("_b").isNull(), F.lit("inserted")).otherwise(F.lit("updated")).alias("change"),
        F.when(F.col("_b").isNull(), F.array().cast("array<string>")).otherwise(changed).alias("changed"),
    )
    nulls = after.where(~full_key(LAYOUT) & (F.col("create_time") == F.lit(LOAD_TIME).cast("timestamp"))).select(
        *keys, F.lit("inserted").alias("change"), F.array().cast("array<string>").alias("changed")
    )
    return full.unionByName(nulls)


# ---------------------------------------------------------------- the loaded roster


def _numbered(roster: DataFrame) -> DataFrame:
    """Rows with leg, member and an all-digit message number, plus its numeric form."""
    r = roster.where(
        F.col("flight_id").isNotNull() & F.col("mm_leg_id").isNotNull() & F.col("id_no").isNotNull()
        & F.col("messagesequenceid").rlike(r"^[0-9]+\z")
    )
    num = tx.digits_number(F.col("messagesequenceid"))
    return r.withColumn("_nd", num["digits"]).withColumn("_nv", num["value"])


def current_crew(roster: DataFrame) -> DataFrame:
    """Per flight leg, the rows with a member that its highest-numbered message stored.

    The per-leg maximum is a map-side-combined aggregate; rows are then joined
    to it on (leg, number), so a leg with many messages spreads over the join.
    """
    r = _numbered(roster)
    leg = ["flight_id", "mm_leg_id"]
    top = r.groupBy(*leg).agg(F.max(F.struct("_nd", "_nv")).alias("_m")).select(
        *leg, F.col("_m._nd").alias("_nd"), F.col("_m._nv").alias("_nv")
    )
    return r.join(top, [*leg, "_nd", "_nv"]).select(*roster.columns)


def latest_roster(roster: DataFrame) -> DataFrame:
    """Per flight leg, the members stored from its highest-numbered message, one row each."""
    member = ["flight_id", "mm_leg_id", "id_no"]
    shown = ["messagesequenceid", "staff_name", "post", "rank_no", "flight_date"]
    # A roster can repeat a member of a message; the row updated last stands for it.
    last = F.max_by(F.struct(*shown), F.struct("update_time", "create_time", *shown)).alias("_last")
    return current_crew(roster).groupBy(*member).agg(last).select(*member, "_last.*")


def latest_roster_per_leg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current crew of every flight leg, from the roster after the batch load."""
    return latest_roster(crew_feed_batch_load(spark, tables_dir))


def revision_changes(roster: DataFrame) -> DataFrame:
    """Members added or removed by each roster message of a leg, against the one before.

    The ordering window runs over one row per (leg, message), not per member;
    set differences are anti-joins on (leg, message, member).
    """
    r = _numbered(roster)
    leg = ["flight_id", "mm_leg_id"]
    msgs = r.select(*leg, "messagesequenceid", "_nd", "_nv").distinct()
    w = Window.partitionBy(*leg).orderBy("_nd", "_nv", "messagesequenceid")
    msgs = msgs.select(*leg, "messagesequenceid", F.lag("messagesequenceid").over(w).alias("prev"))
    members = r.select(*leg, "messagesequenceid", "id_no").distinct()
    current = members.join(msgs, [*leg, "messagesequenceid"])
    prev_members = members.select(*leg, F.col("messagesequenceid").alias("prev"), "id_no")
    added = current.join(prev_members, [*leg, "prev", "id_no"], "left_anti").select(
        *leg, "messagesequenceid", "id_no", F.lit("added").alias("change")
    )
    was = msgs.where(F.col("prev").isNotNull()).join(prev_members, [*leg, "prev"])
    removed = was.join(members, [*leg, "messagesequenceid", "id_no"], "left_anti").select(
        *leg, "messagesequenceid", "id_no", F.lit("removed").alias("change")
    )
    return added.unionByName(removed)


def roster_revision_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crew members added or removed by each successive message of each flight leg."""
    return revision_changes(crew_feed_batch_load(spark, tables_dir))


def crew_duty_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crew member and flight date: the legs the member is on in the current rosters."""
    latest = latest_roster_per_leg(spark, tables_dir).where(F.col("flight_date").isNotNull())
    return latest.groupBy("id_no", "flight_date").agg(
        F.count_distinct("flight_id", "mm_leg_id").alias("legs")
    )
