"""Reading the feed's tables from a folder of Parquet tables.

A tables folder holds ``crew_feed.parquet`` (landed messages),
``crew_roster.parquet`` (the roster table before a load) and
``column_limits.parquet`` (the roster's declared column limits).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedkeeper.functions import sql
from feedkeeper.layout import CREW_LAYOUT, FeedLayout
from feedkeeper.operators.atomic import ColumnLimit, load_column_limits
from feedkeeper.sources.messages import read_messages, spread_messages

FEED = "crew_feed"
ROSTER = "crew_roster"
LIMITS = "column_limits"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_feed(spark: SparkSession, tables_dir: str, spread: bool = False) -> DataFrame:
    """The landed messages, with the declared message schema enforced.

    With ``spread`` the messages are dealt over the cluster by their id, for jobs
    that parse them (see :func:`spread_messages`).
    """
    feed = read_messages(spark, table_path(tables_dir, FEED))
    return spread_messages(feed) if spread else feed


def read_roster(spark: SparkSession, tables_dir: str, layout: FeedLayout = CREW_LAYOUT) -> DataFrame:
    return read_table(spark, tables_dir, ROSTER).selectExpr(*[sql.ident(c) for c in layout.table_columns])


def read_limits(spark: SparkSession, tables_dir: str,
                layout: FeedLayout = CREW_LAYOUT) -> dict[str, ColumnLimit]:
    return load_column_limits(read_table(spark, tables_dir, LIMITS), layout)
