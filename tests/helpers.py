"""Building small feed tables for tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from feedkeeper.layout import CREW_LAYOUT as L
from feedkeeper.sources.messages import MESSAGE_SCHEMA

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def crew_xml(**fields) -> str:
    return "<PolitInfo>" + "".join(f"<{k}>{v}</{k}>" for k, v in fields.items()) + "</PolitInfo>"


def message(seq="1", flight="F1", leg="1", crew=(), extra_flight="", root="Root", header_extra="") -> str:
    """A made-up roster message in its envelope."""
    return (
        f"<Msg><TopicData><![CDATA[<{root}><SysInfo><MessageSequenceID>{seq}</MessageSequenceID>"
        f"<MessageType>ADD</MessageType>{header_extra}</SysInfo>"
        f"<FlightInfo><Flight_Id>{flight}</Flight_Id><Mm_Leg_Id>{leg}</Mm_Leg_Id>"
        f"<Op_Time>t-flight</Op_Time>{extra_flight}</FlightInfo>"
        f"<CrewInfo>{''.join(crew)}</CrewInfo></{root}>]]></TopicData></Msg>"
    )


def feed_df(spark, messages):
    """messages: list of (message_id, value str|bytes, seconds after T0[, source])."""
    rows = []
    for m in messages:
        mid, value, sec = m[0], m[1], m[2]
        src = m[3] if len(m) > 3 else "q1"
        b = value.encode("utf-8") if isinstance(value, str) else value
        rows.append((src, mid, T0 + timedelta(seconds=sec), bytearray(b)))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def write_tables(spark, folder, feed, roster_rows=(), limits=()):
    """Write crew_feed, crew_roster and column_limits tables into ``folder``."""
    from pyspark.sql import types as T

    feed.write.mode("overwrite").parquet(f"{folder}/crew_feed.parquet")
    roster_schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in L.text_columns]
        + [T.StructField("create_time", T.TimestampType()), T.StructField("update_time", T.TimestampType())]
    )
    spark.createDataFrame(list(roster_rows), roster_schema).write.mode("overwrite").parquet(
        f"{folder}/crew_roster.parquet"
    )
    spark.createDataFrame(list(limits), "column_name string, max_length int, not_null boolean").write.mode(
        "overwrite"
    ).parquet(f"{folder}/column_limits.parquet")
    return folder
