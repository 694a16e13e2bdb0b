"""All-or-nothing acceptance of messages against declared column limits.

A table sink has no database to refuse rows, so the declared limits of the
target (greatest length in characters, not-null) are checked here, on the
values as they would be stored. One violating row rejects its whole message.
The check runs on the nested record before flattening, so it costs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedkeeper.functions import sql
from feedkeeper.layout import CREW_LAYOUT, FeedLayout

@dataclass(frozen=True)
class ColumnLimit:
    max_length: int | None
    not_null: bool


def load_column_limits(limits: DataFrame | None, layout: FeedLayout = CREW_LAYOUT
                       ) -> dict[str, ColumnLimit]:
    """Read a ``(column_name, max_length, not_null)`` table into a dict by column.

    Names match the layout's text columns ignoring case and surrounding spaces;
    other names are ignored. A NULL max_length means no length limit. Only the rows
    of known columns reach the driver, where they become column expressions.
    """
    if limits is None:
        return {}
    name = F.lower(F.trim("column_name"))
    rows = limits.where(name.isin(layout.text_columns)).groupBy(name.alias("column_name")).agg(
        F.min("max_length").alias("max_length"), F.max("not_null").alias("not_null")).collect()
    return {r["column_name"]: ColumnLimit(r["max_length"], bool(r["not_null"])) for r in rows}


def violates_sql(value: str, limit: ColumnLimit) -> str:
    """SQL: raw extracted text ``value`` breaks a limit once stored ('' is stored as NULL)."""
    stored = f"nullif({value}, '')"
    tests = []
    if limit.max_length is not None:
        tests.append(f"coalesce(char_length({stored}) > {int(limit.max_length)}, false)")
    if limit.not_null:
        tests.append(f"{stored} IS NULL")
    return sql.any_of(tests)


def message_violation(limits: dict[str, ColumnLimit], layout: FeedLayout = CREW_LAYOUT,
                      kept: str = "kept") -> Column:
    """True when any stored row of the message would break a limit.

    Header and flight values are the same on every row of a message, so they
    are checked once; item values are checked per kept entry. A message with
    no kept entries stores nothing and never violates.
    """
    parent = [violates_sql(sql.ident(c), limits[c])
              for c in layout.header_columns + layout.parent_columns if c in limits]
    item = [violates_sql(f"e.{sql.ident(c)}", limits[c]) for c in layout.stored_item_columns if c in limits]
    items = f"exists({sql.ident(kept)}, e -> {sql.any_of(item)})" if item else "false"
    return F.expr(f"size({sql.ident(kept)}) > 0 AND ({sql.any_of(parent)} OR {items})")


def atomic_messages(df: DataFrame, limits: dict[str, ColumnLimit],
                    layout: FeedLayout = CREW_LAYOUT, kept: str = "kept") -> DataFrame:
    """Add ``status`` (1 accepted, -1 rejected) and ``reason`` per message.

    reason: 'envelope' when no payload was found, else 'xml' when the payload
    is not well-formed, else 'rejected' when a stored row would break a declared
    limit, else NULL. Envelope warnings never reject.
    """
    reason = (
        F.when(F.col("payload").isNull(), F.lit("envelope"))
        .when(~F.col("xml_ok"), F.lit("xml"))
        .when(message_violation(limits, layout, kept), F.lit("rejected"))
    )
    # Emitted through a one-element generator: a later filter on status then
    # stays above it instead of having the whole limit check copied into it.
    # The status follows from the reason, so the limits are checked once.
    checked = df.select("*", F.inline(F.array(F.struct(reason.alias("reason")))))
    return checked.withColumn("status", F.when(F.col("reason").isNull(), F.lit(1)).otherwise(F.lit(-1)))
