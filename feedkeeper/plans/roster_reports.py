"""Reports on the roster table as stored.

All are aggregates with map-side partial steps; none collects a group into
one task. The jobs take ``(spark, tables_dir)``; the functions they call take
the roster DataFrame itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.functions import sql
from feedkeeper.layout import CREW_LAYOUT
from feedkeeper.operators.merge import full_key
from feedkeeper.plans.tables import read_roster

LAYOUT = CREW_LAYOUT


def null_key_groups(roster: DataFrame) -> DataFrame:
    """Rows that can never be updated (a NULL key part), grouped by their key, NULL = NULL."""
    keys = list(LAYOUT.key)
    return roster.where(~full_key(LAYOUT)).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("create_time").alias("first_created"),
        F.max("create_time").alias("last_created"),
    )


def roster_null_key_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return null_key_groups(read_roster(spark, tables_dir))


def null_key_compaction(roster: DataFrame) -> DataFrame:
    """Collapse NULL-key rows with identical text into one; full-key rows pass unchanged."""
    text = LAYOUT.text_columns
    full = roster.where(full_key(LAYOUT)).selectExpr(*[sql.ident(c) for c in LAYOUT.table_columns])
    collapsed = roster.where(~full_key(LAYOUT)).groupBy(*text).agg(
        F.min("create_time").alias("create_time"), F.max("update_time").alias("update_time")
    )
    return full.unionByName(collapsed.selectExpr(*[sql.ident(c) for c in LAYOUT.table_columns]))


def roster_null_key_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return null_key_compaction(read_roster(spark, tables_dir))


def field_profile(roster: DataFrame) -> DataFrame:
    """Per text column: rows, NULLs, exact distinct non-NULL values, greatest length.

    The table is unpivoted to (column, value) and grouped twice: first by
    (column, value), combined map-side, then by column. One shuffle carries the
    distinct pairs; no per-column distinct aggregate multiplies the data.
    """
    text = LAYOUT.text_columns
    long = roster.selectExpr(*[sql.ident(c) for c in text]).unpivot([], text, "column_name", "value")
    pairs = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("long").alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.max(F.char_length("value")).cast("int").alias("max_length"),
    )


def roster_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return field_profile(read_roster(spark, tables_dir))


def approx_distinct_crew_daily(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct crew members per flight date (HyperLogLog++, 1% relative error)."""
    r = read_roster(spark, tables_dir).where(F.col("flight_date").isNotNull() & F.col("id_no").isNotNull())
    return r.groupBy("flight_date").agg(F.approx_count_distinct("id_no", rsd).cast("double").alias("approx_crew"))


def hot_legs(roster: DataFrame, top: int = 20) -> DataFrame:
    """The flight ids holding the most roster rows, their share and distinct legs.

    ``top`` is the report's size. The total row count is one number computed
    first; the ranking is a top-k over one row per flight id.
    """
    total = roster.count()
    g = roster.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("mm_leg_id").alias("legs")
    )
    share = (F.col("rows") / F.lit(float(total))) if total else F.lit(None).cast("double")
    return (
        g.select("flight_id", "rows", share.cast("double").alias("share"), "legs")
        .orderBy(F.col("rows").desc(), F.col("flight_id").asc_nulls_last())
        .limit(top)
    )


def hot_leg_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_legs(read_roster(spark, tables_dir))


def member_history(roster: DataFrame) -> DataFrame:
    """Per crew member: distinct messages and legs, flight-date range, sorted names."""
    r = roster.where(F.col("id_no").isNotNull())
    valid = F.when(
        F.col("flight_date").rlike(r"^\d{4}-\d{2}-\d{2}$"),
        F.try_to_date(F.col("flight_date"), "yyyy-MM-dd"),
    )
    leg = F.when(F.col("flight_id").isNotNull() & F.col("mm_leg_id").isNotNull(),
                 F.struct("flight_id", "mm_leg_id"))
    return r.groupBy("id_no").agg(
        F.count_distinct("messagesequenceid").alias("messages"),
        F.count_distinct(leg).alias("legs"),
        F.min(valid).alias("first_date"),
        F.max(valid).alias("last_date"),
        F.array_sort(F.collect_set("staff_name")).alias("staff_names"),
    )


def crew_member_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return member_history(read_roster(spark, tables_dir))
