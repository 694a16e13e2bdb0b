"""The per-delivery staging plan shared by every load and report.

``stage_deliveries`` turns landed messages into one row per non-empty
delivery with the decoded text, the payload and its warning flag, the parsed
header and flight fields, all item entries, the kept entries and the outcome.
It has no shuffle: each message is handled where it was read. Jobs select what
they need from it and Catalyst prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkeeper.layout import CREW_LAYOUT, FeedLayout
from feedkeeper.operators.atomic import ColumnLimit, atomic_messages
from feedkeeper.operators.envelope import check_envelope, decode_messages
from feedkeeper.operators.records import (
    blank_to_null,
    extract_crew,
    extract_flight,
    extract_header,
    filter_crew,
    flatten_crew,
    parse_messages,
)
from feedkeeper.sources.messages import drop_empty_messages, non_empty

WRITE_ORDER = ("received_at", "message_id", "crew_pos")


def stage_deliveries(feed: DataFrame, limits: dict[str, ColumnLimit] | None = None,
                     layout: FeedLayout = CREW_LAYOUT, charset: str = "UTF-8",
                     keep_empty: bool = False) -> DataFrame:
    """Decode, unwrap, parse, extract, filter and accept or reject every non-empty delivery.

    With ``keep_empty`` zero-byte deliveries stay, flagged by ``empty`` and with
    NULL status and reason, so one pass can count them beside the others.
    """
    if keep_empty:
        df = feed.withColumn("empty", ~non_empty(F.col("value")))
    else:
        df = drop_empty_messages(feed)
    df = decode_messages(df, charset=charset)
    df = stage_payloads(check_envelope(df, layout), limits, layout)
    if keep_empty:
        df = df.withColumn("reason", F.when(~F.col("empty"), F.col("reason"))).withColumn(
            "status", F.when(~F.col("empty"), F.col("status"))
        )
    return df


def stage_payloads(df: DataFrame, limits: dict[str, ColumnLimit] | None = None,
                   layout: FeedLayout = CREW_LAYOUT) -> DataFrame:
    """The steps from ``payload`` on: parse, extract, filter and accept or reject."""
    df = parse_messages(df, layout)
    df = extract_header(df, layout)
    df = extract_flight(df, layout)
    df = extract_crew(df, layout)
    df = filter_crew(df, layout)
    return atomic_messages(df, limits or {}, layout)


def crew_rows(staged: DataFrame, layout: FeedLayout = CREW_LAYOUT,
              carry: tuple[str, ...] = ("message_id",)) -> DataFrame:
    """Stored rows of every parsed message: kept entries flattened, '' as NULL."""
    parsed = staged.where(F.col("xml_ok"))
    return blank_to_null(flatten_crew(parsed, layout, "kept", carry), layout=layout)


def accepted_rows(staged: DataFrame, layout: FeedLayout = CREW_LAYOUT) -> DataFrame:
    """Stored rows of accepted messages, with the columns that give write order."""
    accepted = staged.where(F.col("status") == 1)
    return crew_rows(accepted, layout, carry=("message_id", "received_at"))
