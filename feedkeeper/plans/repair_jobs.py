"""Jobs that mend a loaded roster.

They replay dead letters, correct messages that were read in the wrong
character set, and fill in missing ID numbers.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.functions import text as tx
from feedkeeper.functions.charsets import decode_strictly
from feedkeeper.layout import CREW_LAYOUT, FeedLayout
from feedkeeper.operators.atomic import ColumnLimit
from feedkeeper.operators.merge import full_key, last_write_wins, merge_upsert
from feedkeeper.plans.load import merge_tagged, tag_messages, tagged_columns
from feedkeeper.plans.load_jobs import LOAD_TIME, load_feed
from feedkeeper.plans.stage import accepted_rows, stage_payloads
from feedkeeper.plans.tables import read_feed, read_limits, read_roster
from feedkeeper.sinks.store import SnapshotTable, write_batch_output, written


def replay_dead_letters(spark: SparkSession, letters: DataFrame, roster: SnapshotTable, limits: dict[str, ColumnLimit],
                        now: datetime, out_root: str, batch_id: int, layout: FeedLayout = CREW_LAYOUT) -> tuple[str, str]:
    """Deliver dead letters again as batch ``batch_id``; the paths of the new roster and of the letters that are left.

    Each letter is a delivery, later than all before it, in order of
    ``batch_start`` and ``message_id``. Accepted letters aren't in the new
    quarantine; those that fail again are, with the reason they now have.
    """
    payload = F.when(F.col("reason") != "envelope", F.col("text"))
    again = letters.select("source", "message_id", F.col("batch_start").alias("received_at"), payload.alias("payload"), "text",
                           F.lit(True).alias("envelope_ok"))
    tagged = spark.read.parquet(write_batch_output(
        tagged_columns(stage_payloads(again, limits, layout), layout), out_root, "tagged", batch_id))
    path, _, _ = merge_tagged(spark, tagged, roster, now, batch_id, out_root, layout)
    left = tagged.where("status = -1").select(F.col("received_at").alias("batch_start"), "source", "message_id", "reason",
                                              F.coalesce("payload", "text").alias("text"))
    return path, write_batch_output(left, out_root, "dead_letters", batch_id)


def dead_letter_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the feed, lift all length limits and deliver its dead letters again an hour later; the roster that results."""
    roster, load = load_feed(spark, tables_dir)
    lifted = {column: replace(limit, max_length=None) for column, limit in read_limits(spark, tables_dir).items()}
    path, _ = replay_dead_letters(spark, spark.read.parquet(load.dead_letters_path), roster, lifted,
                                  LOAD_TIME + timedelta(hours=1), roster.path.rsplit("/", 1)[0], 1)
    return spark.read.parquet(path)


def garbled_messages(feed: DataFrame, charset: str = "GB18030") -> DataFrame:
    """The messages that aren't well-formed UTF-8 but are in ``charset``, with their text as UTF-8 in ``value``."""
    suspects = feed.where(~tx.is_valid_utf8(F.col("value")))
    return suspects.withColumn("value", decode_strictly(F.col("value"), charset).cast("binary")).where("value IS NOT NULL")


def corrected_roster(before: DataFrame, after: DataFrame, tagged: DataFrame, corrected: DataFrame, now: datetime,
                     layout: FeedLayout = CREW_LAYOUT) -> DataFrame:
    """The roster that the load of ``tagged`` would have left if some messages had read as in ``corrected``.

    ``before`` and ``after`` are the roster around that load at ``now``. Only the
    keys that a corrected message has, in its old or its new reading, are
    loaded again, from all messages that write them; other rows are kept.
    """
    keys = list(layout.key)
    ids = corrected.select("message_id").distinct()
    misread = accepted_rows(tagged.join(ids, "message_id", "left_semi"), layout)
    right = accepted_rows(corrected, layout)
    touched = written(misread.select(*keys).unionByName(right.select(*keys)).distinct(), "touched_keys").select(
        *[F.col(k).alias(f"_{k}") for k in keys])

    def of_touched(rows: DataFrame, how: str) -> DataFrame:
        """Rows with a NULL key part belong together if all parts are equal, NULLs included."""
        same = F.lit(True)
        for k in keys:
            same &= rows[k].eqNullSafe(touched[f"_{k}"])
        return rows.join(touched, same, how)

    others = accepted_rows(tagged.join(ids, "message_id", "left_anti"), layout)
    writes = written(last_write_wins(of_touched(others.unionByName(right), "left_semi"), layout), "corrected_writes")
    redone = merge_upsert(of_touched(before, "left_semi"), writes, now, layout)
    return of_touched(after.select(*layout.table_columns), "left_anti").unionByName(redone)


def garbled_message_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the feed as UTF-8, then correct the rows of messages that were sent in GB18030; the repaired roster."""
    _, load = load_feed(spark, tables_dir)
    corrected = written(tag_messages(garbled_messages(read_feed(spark, tables_dir, spread=True)), read_limits(spark, tables_dir)),
                        "corrected_messages")
    return written(corrected_roster(read_roster(spark, tables_dir), spark.read.parquet(load.roster_path),
                                    spark.read.parquet(load.tagged_path), corrected, LOAD_TIME), "repaired_roster")


def with_missing_ids(roster: DataFrame, layout: FeedLayout = CREW_LAYOUT, person: str = "staff_code", id_col: str = "id_no") -> DataFrame:
    """Fill a NULL ``id_col`` from other rows of the same ``person``, if these hold exactly one; ``filled`` tells where.

    Rows that share a full key with a filled row become one with it: the texts
    of the row updated last, the earliest creation and the latest update. All
    other rows stay, repeated ones included.
    """
    known = roster.where(f"{person} IS NOT NULL AND {id_col} IS NOT NULL").groupBy(person).agg(
        F.min(id_col).alias("_id"), F.max(id_col).alias("_other")).where("_id = _other").select(person, "_id")
    without = roster.where(f"{id_col} IS NULL").join(known, person, "left")
    filled = written(without.withColumn(id_col, F.col("_id")).select(*layout.table_columns, F.expr("_id IS NOT NULL").alias("filled")),
                     "rows_without_id")
    others = roster.where(f"{id_col} IS NOT NULL").select(*layout.table_columns, F.lit(False).alias("filled"))
    keys = list(layout.key)
    joining = filled.where("filled").where(full_key(layout))
    touched = joining.select(*keys).distinct()
    text = layout.text_columns
    merged = joining.unionByName(others.join(touched, keys, "left_semi")).groupBy(*keys).agg(
        F.max(F.struct("update_time", *text)).alias("_last"), F.min("create_time").alias("create_time"), F.max("filled").alias("filled"))
    return merged.select(*[f"_last.{c}" for c in text], "create_time", "_last.update_time", "filled").unionByName(
        others.join(touched, keys, "left_anti").select(*layout.table_columns, "filled")).unionByName(
        filled.where(~F.col("filled") | ~full_key(layout)))


def roster_missing_id_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The roster with missing ID numbers filled in, so that later deliveries update those rows."""
    return written(with_missing_ids(read_roster(spark, tables_dir)), "repaired_roster")
