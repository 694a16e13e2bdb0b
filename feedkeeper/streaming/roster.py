"""The roster that a streaming load keeps: a base table and the changes of later micro-batches.

Micro-batches only add their own changes. :func:`fold_changes` merges those of
finished micro-batches into a new base table from time to time, so that a read
merges what came since, however long the stream has run.

A base table's folder is named for the last micro-batch in it, and readers take
it once Spark has marked it as complete. So the table and the record of what it
holds appear in one step, and one that was broken off is never read. Older
bases and folded changes stay where they are, for readers that have begun with
them; remove them as your storage needs.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.layout import CREW_LAYOUT, FeedLayout
from feedkeeper.operators.merge import full_key, merge_upsert
from feedkeeper.sinks.store import is_complete, list_children, read_text


def recorded_folders(spark: SparkSession, checkpoint: str) -> dict[int, dict]:
    """The folders that a stream has written to, by the first micro-batch that used them."""
    root = f"{checkpoint.rstrip('/')}/folders"
    return {int(n): json.loads(read_text(spark, f"{root}/{n}")) for n in list_children(spark, root) if n.isdigit()}


def latest_roster(spark: SparkSession, checkpoint: str, initial: DataFrame,
                  layout: FeedLayout = CREW_LAYOUT) -> DataFrame:
    """The ``initial`` roster with the changes of all micro-batches of a stream merged into it.

    A key takes the values of the last batch that wrote it. This equals merging
    batch after batch, and the changes are joined to the roster once.
    """
    folders = recorded_folders(spark, checkpoint)
    merged, base = _base(spark, folders, initial, layout)
    return with_changes(spark, folders, base, merged, _last_batch(spark, checkpoint, "offsets"), layout)


def fold_changes(spark: SparkSession, checkpoint: str, initial: DataFrame, layout: FeedLayout = CREW_LAYOUT) -> int:
    """Merge the changes of all finished micro-batches into a new base table; the last micro-batch that is in it.

    ``initial`` is the roster from before the stream, as for :func:`latest_roster`.
    It can run while the stream does, but only once at a time. Without new
    changes nothing is written. A run that fails leaves the roster as it is, and
    the next one starts from the last complete base.
    """
    folders = recorded_folders(spark, checkpoint)
    merged, base = _base(spark, folders, initial, layout)
    # A micro-batch that isn't finished can run again and write other times.
    last = _last_batch(spark, checkpoint, "commits")
    held = [f["roster_path"] for first, f in sorted(folders.items()) if first <= last and f["roster_path"]]
    if last <= merged or not held:
        return merged
    with_changes(spark, folders, base, merged, last, layout).write.parquet(f"{held[-1]}/base/{last}-{uuid.uuid4().hex}")
    return last


def _last_batch(spark: SparkSession, checkpoint: str, log: str) -> int:
    """The last micro-batch in a log of the checkpoint, of which Spark keeps the newest entries; -1 for none."""
    return max((int(n) for n in list_children(spark, f"{checkpoint.rstrip('/')}/{log}") if n.isdigit()), default=-1)


def _base(spark: SparkSession, folders: dict[int, dict], initial: DataFrame, layout: FeedLayout) -> tuple[int, DataFrame]:
    """The last micro-batch in the newest complete base table (-1 for none), and the table."""
    found = [(int(name.split("-")[0]), f"{path}/base/{name}") for path in {f["roster_path"] for f in folders.values()} if path
             for name in list_children(spark, f"{path}/base")]
    for last, path in sorted(found, reverse=True):
        if is_complete(spark, path):
            return last, spark.read.schema(initial.select(*layout.table_columns).schema).parquet(path)
    return -1, initial.select(*layout.table_columns)


def with_changes(spark: SparkSession, folders: dict[int, dict], roster: DataFrame, after: int, last: int,
                  layout: FeedLayout) -> DataFrame:
    """``roster`` with the changes of the micro-batches from ``after + 1`` to ``last``, read by their names alone."""
    paths: dict[str, list[str]] = {}
    for batch_id in range(after + 1, last + 1):
        root = folders[max(first for first in folders if first <= batch_id)]["roster_path"] if min(
            folders, default=last + 1) <= batch_id else None
        if root and is_complete(spark, f"{root}/changes/batch_id={batch_id}"):
            paths.setdefault(root, []).append(f"{root}/changes/batch_id={batch_id}")
    if not paths:
        return roster
    types = ", ".join(f"`{c}` string" for c in layout.text_columns) + ", written_at timestamp, batch_id long"
    rows = None
    for root, some in paths.items():
        more = spark.read.schema(types).option("basePath", f"{root}/changes").parquet(*some)
        rows = more if rows is None else rows.unionByName(more)
    newest = rows.where(full_key(layout)).groupBy(*layout.key).agg(
        F.max_by(F.struct(*layout.non_key_columns), "batch_id").alias("_last"),
        F.min("written_at").alias("create_time"), F.max("written_at").alias("update_time"))
    inserted = rows.where(~full_key(layout)).withColumns({"create_time": F.col("written_at"), "update_time": F.col("written_at")})
    return merge_upsert(roster, newest.select("*", "_last.*").select(*layout.table_columns).unionByName(
        inserted.select(*layout.table_columns)), layout=layout)
