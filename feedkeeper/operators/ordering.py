"""Comparing rows with their neighbours in one order over a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedkeeper.sinks.store import written


def with_position(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``position``: 1 for the first row in ``order``, then 2, 3 and so on. No two rows may tie.

    Spark sorts the rows into slices of even size, so one key with very many
    rows spreads over several; only the sizes of the slices meet in one task.
    A row's neighbour is found by a join on ``position``.
    """
    placed = written(rows.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id()), "rows_in_order")
    sizes = placed.groupBy("_slice").agg(F.count("*").alias("_size"))
    earlier = sizes.select("_slice", (F.sum("_size").over(Window.orderBy("_slice")) - F.col("_size")).alias("_earlier"))
    within = F.row_number().over(Window.partitionBy("_slice").orderBy(*order))
    return placed.join(earlier, "_slice").withColumn("position", F.col("_earlier") + within).drop("_slice", "_earlier")
