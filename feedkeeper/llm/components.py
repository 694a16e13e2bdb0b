"""Connected components of a link table, by repeated star contraction in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkeeper.sinks.store import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest member of each node's component.

    ``links`` has two columns of one ordered type, ``a`` and ``b``; each row
    links them, in either order, repeats and self-links allowed. Returns one row
    ``(node, component)`` per node that is linked to another; nothing for an
    empty table or rows with a NULL.

    Every round first ties each node's larger neighbours, then its smaller
    ones, to the smallest node known near it. Nodes with very many links only
    contribute an aggregated minimum and split joins, never a collected list.
    Links compress so well in files that Spark would broadcast more of them than
    its driver can hold, so joins are asked to shuffle.
    """
    links = written(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links")
    before = None
    while True:
        links = written(_tie_smaller(_tie_larger(links)), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now


def _tie_larger(links: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest of the node and its neighbours."""
    nearest = links.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("least"))
    return links.join(nearest.hint("merge"), "b", "left").select("a", F.coalesce("least", "b").alias("b")).distinct()


def _tie_smaller(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    nearest = links.groupBy("a").agg(F.min("b").alias("least"))
    ties = links.join(nearest.hint("merge"), "a")
    return ties.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
        nearest.select("a", F.col("least").alias("b"))).distinct()
