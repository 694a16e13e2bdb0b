"""Per-message outcomes: dead letters and outcome counts.

Failed payloads go to a dead-letter table with their reason; they are never
logged, because they carry personal data (passport, id and phone numbers).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def batch_start(col: str = "received_at"):
    """The whole UTC second a delivery was received in: its one-second micro-batch."""
    return F.date_trunc("second", F.col(col))


def dead_letters(tagged: DataFrame) -> DataFrame:
    """Failed deliveries ``(batch_start, source, message_id, reason, text)``.

    text is the payload when one was found, else the whole decoded message.
    Rows stored twice give two dead letters: each is a delivery.
    """
    return tagged.where(F.col("status") == -1).select(
        batch_start().alias("batch_start"),
        "source",
        "message_id",
        "reason",
        F.coalesce(F.col("payload"), F.col("text")).alias("text"),
    )


def outcome_counts(tagged: DataFrame) -> DataFrame:
    """Messages per ``(batch_start, status)``; statuses without messages give no row.

    A two-phase hash aggregate (map-side partial counts), so a hot second or a
    dominant status adds no skew.
    """
    return tagged.groupBy(batch_start().alias("batch_start"), "status").agg(
        F.count(F.lit(1)).alias("count")
    )
