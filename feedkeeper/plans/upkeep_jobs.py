"""Jobs that keep the roster and the feed in order: gaps, leftovers, superseded messages, masked copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedkeeper.functions import text as tx
from feedkeeper.layout import CREW_LAYOUT
from feedkeeper.operators.masking import mask_columns
from feedkeeper.operators.merge import full_key
from feedkeeper.plans.feed_jobs import extract_header_job
from feedkeeper.plans.load_jobs import load_feed
from feedkeeper.plans.stage import accepted_rows
from feedkeeper.plans.tables import read_roster
from feedkeeper.sinks.store import new_run_dir, written

LAYOUT = CREW_LAYOUT
LEG = ["flight_id", "mm_leg_id"]
#: The roster's columns that tell who someone is.
PERSONAL = ["staff_code", "staff_name", "eng_surname", "eng_name", "license_no", "board_card_no", "passport_code", "visa_code",
            "birthday", "mobile_tel", "p_code", "id_no"]


def missing_ranges(numbers: DataFrame) -> DataFrame:
    """The runs of whole numbers that are missing between the least and the greatest ``n``.

    Numbers are sorted into ranges of even size, one per partition, and compared
    with the next one there; only the ends of the ranges meet in one task.
    """
    placed = written(numbers.select("n").distinct().repartitionByRange("n").select(
        "n", F.spark_partition_id().alias("part")), "seen_numbers")
    inside = placed.select("n", F.lead("n").over(Window.partitionBy("part").orderBy("n")).alias("next"))
    ends = placed.groupBy("part").agg(F.min("n").alias("first"), F.max("n").alias("n"))
    between = ends.select("n", F.lead("first").over(Window.orderBy("first")).alias("next"))
    return inside.unionByName(between).where("next > n + 1").selectExpr(
        "n + 1 AS first_missing", "next - 1 AS last_missing", "next - n - 1 AS missing")


def missing_message_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranges of message numbers that neither the feed nor the roster holds, to ask the sender for.

    Numbers have 1 to 18 digits; other values are skipped. Messages that can't be
    parsed don't count as received.
    """
    seen = extract_header_job(spark, tables_dir).select("messagesequenceid").unionByName(
        read_roster(spark, tables_dir).select("messagesequenceid"))
    return missing_ranges(seen.where(F.col("messagesequenceid").rlike(r"^[0-9]{1,18}\z")).select(
        F.col("messagesequenceid").cast("long").alias("n")))


def mark_superseded(roster: DataFrame) -> DataFrame:
    """Add ``archived``: whether a row's message has a smaller number than its leg's current one.

    The current message is the greatest number among the leg's rows with a
    member. Rows without a leg or an all-digit number are never superseded.
    """
    digits = F.col("messagesequenceid").rlike(r"^[0-9]+\z")
    parts = tx.digits_number(F.col("messagesequenceid"))
    numbered = roster.withColumn("_number", F.when(digits, F.struct(parts["digits"].alias("d"), parts["value"].alias("v"))))
    current = numbered.where("id_no IS NOT NULL AND flight_id IS NOT NULL AND mm_leg_id IS NOT NULL").groupBy(*LEG).agg(
        F.max("_number").alias("_current"))
    return numbered.join(current, LEG, "left").select(
        *roster.columns, F.coalesce(F.col("_number") < F.col("_current"), F.lit(False)).alias("archived"))


def superseded_roster_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the roster into an archive of superseded messages and the rows that remain.

    One write makes both tables, the folders ``archived=true`` and
    ``archived=false``, so each row is in exactly one of them.
    """
    marked = mark_superseded(read_roster(spark, tables_dir))
    out = new_run_dir(spark, "roster_archive")
    marked.write.partitionBy("archived").parquet(out)
    return spark.read.schema(marked.schema).parquet(out)


def resent_message_leftovers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster keys of messages whose last accepted copy no longer lists the member.

    Loading a message again never deletes, so a member dropped from it stays.
    """
    _, load = load_feed(spark, tables_dir)
    accepted = spark.read.parquet(load.tagged_path).where("status = 1")
    last = accepted.where("messagesequenceid != ''").groupBy("messagesequenceid").agg(
        F.max(F.struct("received_at", "message_id")).alias("_last")).select(
        "messagesequenceid", "_last.message_id", "_last.received_at")
    keys = list(LAYOUT.key)
    held = spark.read.parquet(load.roster_path).where(full_key(LAYOUT)).select(*keys).distinct()
    listed = accepted_rows(accepted, LAYOUT).select(*keys, "message_id")
    return held.join(last, "messagesequenceid").join(listed, [*keys, "message_id"], "left_anti").select(
        *keys, "message_id", "received_at")


def roster_masked_copy(spark: SparkSession, tables_dir: str, secret: str | bytes | None = None) -> DataFrame:
    """A copy of the roster for analysts, with stand-ins for all personal values.

    Copies made with the same ``secret`` can be joined; keep it to yourself.
    """
    return written(mask_columns(read_roster(spark, tables_dir), PERSONAL, secret), "masked_roster")
