"""Loading a batch of landed messages into the roster table.

One batch, whether a backfill or a streaming micro-batch, runs the same steps:

1. tag every delivery with its outcome and write the tagged messages once
   (everything after reads this table, so the parse runs once and an
   executor lost later does not re-parse or re-check anything);
2. flatten the accepted messages into rows, keep the last write per key;
3. upsert them into the roster snapshot left by the previous batch and write
   the new snapshot;
4. write the batch's dead letters and outcome counts.

Every output of batch ``n`` lives in a folder of its own and is overwritten
when the batch runs again, so a replay after a failure leaves the same state.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.functions import sql
from feedkeeper.layout import CREW_LAYOUT, FeedLayout
from feedkeeper.operators.atomic import ColumnLimit
from feedkeeper.operators.merge import last_write_wins, merge_upsert
from feedkeeper.plans.stage import accepted_rows, stage_deliveries
from feedkeeper.sinks.outcomes import dead_letters, outcome_counts
from feedkeeper.sinks.store import SnapshotTable, write_batch_output


def tag_messages(feed: DataFrame, limits: dict[str, ColumnLimit], layout: FeedLayout = CREW_LAYOUT,
                 charset: str = "UTF-8") -> DataFrame:
    """One row per non-empty delivery with its outcome and what later steps need.

    Failed deliveries keep their payload (or, without one, their text) for the
    dead-letter table; accepted ones keep header, flight and kept entries.
    """
    return tagged_columns(stage_deliveries(feed, limits, layout, charset), layout)


def tagged_columns(staged: DataFrame, layout: FeedLayout = CREW_LAYOUT) -> DataFrame:
    """The columns of staged deliveries that loads write and read again."""
    keep = ["source", "message_id", "received_at", "status", "reason", "envelope_ok", "xml_ok"]
    return staged.selectExpr(
        *[sql.ident(c) for c in keep],
        "CASE WHEN status = -1 THEN payload END AS payload",
        "CASE WHEN status = -1 AND payload IS NULL THEN text END AS text",
        *[sql.ident(c) for c in layout.header_columns + layout.parent_columns], "kept",
    )


@dataclass
class BatchResult:
    batch_id: int
    roster_path: str
    tagged_path: str
    dead_letters_path: str
    counts_path: str
    inserted: int | None = None
    updated: int | None = None


def latest_writes(spark: SparkSession, tagged: DataFrame, out_root: str, batch_id: int,
                  layout: FeedLayout = CREW_LAYOUT) -> DataFrame:
    """The batch's accepted rows reduced to the last write per key, written once and read back.

    The merge uses these rows three ways (join, NULL-key inserts, candidate
    ids); reading them from a written table keeps each use a plain scan.
    """
    rows = last_write_wins(accepted_rows(tagged, layout), layout)
    return spark.read.parquet(write_batch_output(rows, out_root, "rows", batch_id))


def merge_tagged(spark: SparkSession, tagged: DataFrame, roster: SnapshotTable, now: datetime,
                 batch_id: int, out_root: str, layout: FeedLayout = CREW_LAYOUT, with_stats: bool = False
                 ) -> tuple[str, int | None, int | None]:
    """Merge the accepted rows of tagged deliveries onto the snapshot before ``batch_id``.

    Writes snapshot ``batch_id``; returns its path and, with ``with_stats``, the
    numbers of rows inserted and of target rows updated.
    """
    target = roster.before(batch_id).selectExpr(*[sql.ident(c) for c in layout.table_columns])
    rows = latest_writes(spark, tagged, out_root, batch_id, layout)
    merged = merge_upsert(target, rows, now, layout, with_action=with_stats)
    if not with_stats:
        return roster.write(batch_id, merged), None, None
    merged = merged.persist()
    try:
        counts = {r["action"]: r["n"]
                  for r in merged.groupBy("action").agg(F.count(F.lit(1)).alias("n")).collect()}
        path = roster.write(batch_id, merged.drop("action"))
    finally:
        merged.unpersist()
    return path, counts.get("insert", 0), counts.get("update", 0)


def load_batch(spark: SparkSession, feed: DataFrame, roster: SnapshotTable, limits: dict[str, ColumnLimit],
               now: datetime, out_root: str, batch_id: int, layout: FeedLayout = CREW_LAYOUT,
               charset: str = "UTF-8", with_stats: bool = False) -> BatchResult:
    """Load one batch of deliveries onto the roster snapshot older than ``batch_id``."""
    return load_tagged(spark, tag_messages(feed, limits, layout, charset), roster, now, out_root, batch_id,
                       layout, with_stats)


def load_tagged(spark: SparkSession, tagged: DataFrame, roster: SnapshotTable, now: datetime,
                out_root: str, batch_id: int, layout: FeedLayout = CREW_LAYOUT,
                with_stats: bool = False) -> BatchResult:
    """Load one batch of already tagged deliveries (see :func:`tag_messages`)."""
    tagged_path = write_batch_output(tagged, out_root, "tagged", batch_id)
    tagged = spark.read.parquet(tagged_path)
    roster_path, inserted, updated = merge_tagged(spark, tagged, roster, now, batch_id, out_root, layout,
                                                  with_stats)
    dl_path = write_batch_output(dead_letters(tagged), out_root, "dead_letters", batch_id)
    counts_path = write_batch_output(outcome_counts(tagged), out_root, "outcome_counts", batch_id)
    return BatchResult(batch_id, roster_path, tagged_path, dl_path, counts_path, inserted, updated)
