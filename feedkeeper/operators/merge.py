"""Reducing a batch to the last write per key and upserting it into a table.

The target is keyed by the layout's key columns compared with plain equality,
so a row with a NULL key part never matches: it is always inserted and never
updated. Both operators route such rows around their shuffles.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedkeeper.functions import sql
from feedkeeper.layout import CREW_LAYOUT, FeedLayout

DEFAULT_WRITE_ORDER = ("received_at", "message_id", "crew_pos")

def full_key(layout: FeedLayout = CREW_LAYOUT) -> Column:
    """True when every key part is non-NULL (the row can match a target row)."""
    return F.expr(sql.all_of([f"{sql.ident(k)} IS NOT NULL" for k in layout.key]))


def last_write_wins(rows: DataFrame, layout: FeedLayout = CREW_LAYOUT,
                    order: tuple[str, ...] = DEFAULT_WRITE_ORDER,
                    extra: tuple[str, ...] = ("message_id", "crew_pos")) -> DataFrame:
    """Keep the latest row in write order per full key; keep every NULL-key row.

    Full-key rows are reduced with ``max_by`` in an aggregate, which combines
    map-side before the shuffle, so a key repeated by many deliveries costs one
    row per input split instead of a hot sort partition. Rows with a NULL key
    part never meet a shuffle here. Output: the layout's text columns plus
    ``extra``.
    """
    out_cols = list(extra) + layout.text_columns
    value_cols = [c for c in out_cols if c not in layout.key]
    full = rows.where(full_key(layout))
    value = "struct(" + ", ".join(sql.ident(c) for c in value_cols) + ")"
    when = "struct(" + ", ".join(sql.ident(c) for c in order) + ")"
    latest = (
        full.groupBy(*layout.key)
        .agg(F.expr(f"max_by({value}, {when})").alias("_w"))
        .selectExpr(*[sql.ident(c) if c in layout.key else f"_w.{sql.ident(c)} AS {sql.ident(c)}"
                      for c in out_cols])
    )
    nulls = rows.where(~full_key(layout)).selectExpr(*[sql.ident(c) for c in out_cols])
    return latest.unionByName(nulls)


def merge_upsert(target: DataFrame, rows: DataFrame, now: datetime | Column | None = None,
                 layout: FeedLayout = CREW_LAYOUT, with_action: bool = False) -> DataFrame:
    """Upsert ``rows`` into ``target`` by the layout's key.

    A target row whose key equals a row's key takes every other text column
    from the row, NULLs included, keeps ``create_time`` and sets ``update_time``
    to ``now``. A row that matches nothing is inserted with both audit times
    ``now``. Unmatched target rows stay as they are; nothing is deleted. Rows
    must have unique full keys (see :func:`last_write_wins`). Without ``now``,
    rows bring their own ``create_time`` and ``update_time``.

    With ``with_action`` an ``action`` column tells 'insert', 'update' or 'keep'.

    The target is left-joined to the rows, which Spark broadcasts when it
    measures them as small, so an untouched target isn't shuffled for a small
    batch. Rows whose key the target lacks are found from the keys alone.
    """
    cols, text, keys = layout.table_columns, layout.text_columns, list(layout.key)
    q = sql.ident
    if now is not None:
        when = now if isinstance(now, Column) else F.lit(now).cast("timestamp")
        rows = rows.withColumns({"create_time": when, "update_time": when})
    rows = rows.selectExpr(*[q(c) for c in cols])
    target = target.selectExpr(*[q(c) for c in cols])
    t_full = target.where(full_key(layout))

    new = rows.where(full_key(layout)).selectExpr(*[f"{q(c)} AS {q('r_' + c)}" for c in cols], "true AS _r")
    same = F.expr(sql.all_of([f"{q(k)} = {q('r_' + k)}" for k in keys]))
    changed = [q(k) if k in keys or k == "create_time" else f"IF(_r, {q('r_' + k)}, {q(k)}) AS {q(k)}" for k in cols]
    kept = t_full.join(new, same, "left").withColumn("_r", F.coalesce("_r", F.lit(False))).selectExpr(
        *changed, *(["IF(_r, 'update', 'keep') AS action"] if with_action else []))

    matched = t_full.select(*keys).join(rows.where(full_key(layout)).select(*keys), keys, "left_semi").distinct()
    inserted = rows.where(full_key(layout)).join(matched, keys, "left_anti").selectExpr(*[q(c) for c in cols])

    def tagged(df: DataFrame, value: str) -> DataFrame:
        return df.withColumn("action", F.lit(value)) if with_action else df

    return (kept.unionByName(tagged(target.where(~full_key(layout)), "keep"))
            .unionByName(tagged(inserted, "insert"))
            .unionByName(tagged(rows.where(~full_key(layout)), "insert")))


def merge_action_counts(target: DataFrame, rows: DataFrame,
                        layout: FeedLayout = CREW_LAYOUT) -> DataFrame:
    """Count batch rows that would update target rows and rows that would insert.

    Output ``(action, rows, target_rows)``: 'update' rows have a full key equal
    to some target key, and target_rows counts the target rows they overwrite;
    every other row is an 'insert' with target_rows 0. The target is reduced to
    one count per key (map-side combined) before it meets the batch.
    """
    keys = list(layout.key)
    t_keys = target.where(full_key(layout)).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    r = rows.select(*keys)
    r_full = r.where(full_key(layout)).join(t_keys, keys, "left")
    per_row = r_full.select(
        F.when(F.col("_n").isNotNull(), F.lit("update")).otherwise(F.lit("insert")).alias("action"),
        F.coalesce(F.col("_n"), F.lit(0)).alias("_n"),
    ).unionByName(r.where(~full_key(layout)).select(F.lit("insert").alias("action"), F.lit(0).cast("long").alias("_n")))
    return per_row.groupBy("action").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("_n").cast("long").alias("target_rows")
    )


def merge_actions_by_batch(target: DataFrame, changes: DataFrame, layout: FeedLayout = CREW_LAYOUT) -> DataFrame:
    """What merging batch after batch into ``target`` does: ``(batch_id, inserted, updated)``.

    ``changes`` holds the rows of all batches, with unique full keys in each.
    A row updates the target's rows with its key, or else the one that an earlier
    batch inserted. That depends on the keys alone, so only these are moved.
    """
    keys = list(layout.key)
    stored = target.where(full_key(layout)).groupBy(*keys).agg(F.count(F.lit(1)).alias("_stored"))
    nth = F.row_number().over(Window.partitionBy(*keys).orderBy("batch_id"))
    full = changes.where(full_key(layout)).select(*keys, "batch_id").withColumn("_nth", nth).join(stored, keys, "left").select(
        "batch_id", F.coalesce("_stored", F.when(F.col("_nth") > 1, 1), F.lit(0)).alias("_updated"))
    rows = full.unionByName(changes.where(~full_key(layout)).select("batch_id", F.lit(0).cast("long").alias("_updated")))
    return rows.groupBy("batch_id").agg(F.count_if(F.col("_updated") == 0).alias("inserted"), F.sum("_updated").alias("updated"))
