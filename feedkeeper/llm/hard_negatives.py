"""Hard negatives for contrastive training: rows of other classes that score nearly as high as a positive.

Scores are inner products. The anchors are joined to a tree of short edges. If
a child anchor lies at distance d from its parent, its score with a row differs
from the parent's by at most d times the row's norm. So a child needs exact
scores only for rows that may fall into one of its windows of wanted scores.
How many those are depends on the data: anchors far from each other need all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedkeeper.sinks.store import new_run_dir, written

#: Anchors in a tree, about; one tree at a time is sent to all tasks.
TREE_ANCHORS = 4096
BLOCK_ROWS = 4096
FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@dataclass(frozen=True)
class Anchors:
    """A spanning tree, parents before their children: each anchor's depth and distance to its parent."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    depths: np.ndarray
    edges: np.ndarray


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        percent: tuple[int, int] = (80, 100), scale: float = 256, id_col: str = "vec_id",
                        vector_col: str = "embedding", label_col: str = "label",
                        tree_anchors: int = TREE_ANCHORS) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels within a window of scores.

    Components become whole numbers, ``floor(scale * x)``, so that scores are
    exact up to 2^53. An anchor's positives are its ``positives`` best other rows
    of the same label. A negative's score lies between the two ``percent`` of
    the positive's; the ``negatives`` best are returned with their ``rank``.
    Higher scores come first, then smaller ids.

    Rows with a NULL id or label take no part, nor do those with a vector that is
    NULL or has a NULL or non-finite component. Shorter vectors count as filled
    up with zeros. Of anchors that share an id one stands for all; other rows
    that share one each count. Anchors without positives or negatives, and empty
    tables, give no rows. Other columns are ignored.
    """
    spark = vectors.sparkSession
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"), is_anchor.alias("is_anchor"))
    chosen = rows.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    chosen = written(chosen.select("id", "row.label", "row.vector"), "anchors")
    trees = chosen.count() // tree_anchors + 1
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0

    def found_by(anchors: Anchors, windows: list[list[tuple[int, float, float]]], same_label: bool, most: int) -> DataFrame:
        """The best rows of each window over all tasks: ``(anchor_id, window, id, score, rank)``."""
        sent = spark.sparkContext.broadcast((anchors, windows))

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from _search(batches, *sent.value, width, scale, same_label, most)

        best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
        return rows.select("id", "label", "vector").mapInArrow(run, "anchor_id long, window long, id long, score long").select(
            "*", F.row_number().over(best).alias("rank")).where(F.col("rank") <= most)

    out = new_run_dir(spark, "hard_negatives")
    spark.createDataFrame([], FOUND).write.parquet(out)
    for tree in range(trees):
        members = chosen.where(F.pmod(F.xxhash64("id"), F.lit(trees)) == tree).toArrow()
        if not len(members):
            continue
        anchors = spanning_tree(members["id"].to_numpy(), members["label"].to_numpy(),
                                _matrix(members["vector"].combine_chunks(), width, scale))
        everything = [[(0, -np.inf, np.inf)]] * len(anchors.ids)
        # At most `positives` rows for each anchor of the tree.
        near = found_by(anchors, everything, True, positives).select("anchor_id", "id", "score").toArrow().to_pylist()
        windows: dict[int, list[tuple[int, float, float]]] = {}
        for row in near:
            low, high = (row["score"] * p / 100 for p in percent)
            windows.setdefault(row["anchor_id"], []).append((row["id"], low, high))
        scores = spark.createDataFrame(
            [(r["anchor_id"], r["id"], r["score"]) for r in near], "anchor_id long, positive_id long, positive_score long")
        hard = found_by(anchors, [windows.get(i, []) for i in anchors.ids.tolist()], False, negatives).select(
            "anchor_id", F.col("window").alias("positive_id"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
        hard.join(scores, ["anchor_id", "positive_id"]).select(
            "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").write.mode("append").parquet(out)
    return spark.read.schema(FOUND).parquet(out)


def spanning_tree(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Anchors:
    """Join anchors to a tree of least total length; each next anchor is the nearest to those in it."""
    n = len(ids)
    parent, nearest = np.full(n, -1), np.full(n, np.inf)
    waiting, children, length = np.ones(n, bool), [[] for _ in range(n)], np.zeros(n)
    new = 0
    for _ in range(n - 1):
        waiting[new] = False
        distance = np.sqrt(((vectors - vectors[new]) ** 2).sum(1))
        closer = waiting & (distance < nearest)
        nearest[closer], parent[closer] = distance[closer], new
        new = int(np.where(waiting, nearest, np.inf).argmin())
        if not waiting[new]:  # all that are left are endlessly far: hang them on the first
            new = int(waiting.argmax())
            nearest[new], parent[new] = np.inf, 0
        children[parent[new]].append(new)
        length[new] = nearest[new]
    order, depths, open_ = [], [], [(0, 0)]
    while open_:
        at, depth = open_.pop()
        order.append(at)
        depths.append(depth)
        open_ += [(child, depth + 1) for child in children[at]]
    return Anchors(ids[order], labels[order], vectors[order], np.array(depths), length[order])


def _matrix(lists: pa.ListArray, width: int, scale: float) -> np.ndarray:
    """Vectors as rows of whole numbers, filled up with zeros."""
    sizes = np.diff(lists.offsets.to_numpy())
    rows = np.zeros((len(lists), width))
    rows[np.arange(width) < sizes[:, None]] = np.floor(scale * lists.flatten().to_numpy(zero_copy_only=False))
    return rows


def _search(batches: Iterable[pa.RecordBatch], anchors: Anchors, windows: list[list[tuple[int, float, float]]],
            width: int, scale: float, same_label: bool, most: int) -> Iterator[pa.RecordBatch]:
    """For each window ``(name, lowest, highest score)`` of each anchor, the best rows among all batches of a task."""
    best = [[(np.empty(0), np.empty(0, np.int64)) for _ in some] for some in windows]
    lowest = [[low for _, low, _ in some] for some in windows]
    for batch in batches:
        for at in range(0, len(batch), BLOCK_ROWS):
            block = batch[at:at + BLOCK_ROWS]
            ids, labels = block.column(0).to_numpy(), block.column(1).to_numpy(zero_copy_only=False)
            rows = _matrix(block.column(2), width, scale)
            norms = np.sqrt((rows ** 2).sum(1))
            known: dict[int, tuple[np.ndarray, np.ndarray]] = {}
            for i, depth in enumerate(anchors.depths.tolist()):
                if depth == 0:
                    low = high = rows @ anchors.vectors[i]
                    asked = np.ones(len(ids), bool)
                else:
                    # A little more than the bound, for what rounding may take away.
                    reach = anchors.edges[i] * norms * (1 + 1e-9) + 1
                    low, high = known[depth - 1][0] - reach, known[depth - 1][1] + reach
                    asked = np.zeros(len(ids), bool)
                    if windows[i]:
                        asked = (high >= min(lowest[i])) & (low <= max(w[2] for w in windows[i]))
                asked &= (labels == anchors.labels[i]) & (ids != anchors.ids[i]) if same_label else labels != anchors.labels[i]
                scored = np.flatnonzero(asked)
                # Most rows: cheaper to score all than to copy those asked for.
                exact = (rows @ anchors.vectors[i])[scored] if len(scored) * 2 > len(ids) else rows[scored] @ anchors.vectors[i]
                if depth:
                    low[scored] = high[scored] = exact
                known[depth] = low, high
                for w, (_, _, highest) in enumerate(windows[i]):
                    inside = (exact >= lowest[i][w]) & (exact <= highest)
                    if inside.any():
                        scores, names = np.r_[best[i][w][0], exact[inside]], np.r_[best[i][w][1], ids[scored[inside]]]
                        first = np.lexsort((names, -scores))[:most]
                        best[i][w] = scores[first], names[first]
                        if len(first) == most:
                            lowest[i][w] = scores[first[-1]]
    found = [(anchor, name, row, int(score)) for anchor, some, tops in zip(anchors.ids.tolist(), windows, best)
             for (name, _, _), (scores, names) in zip(some, tops) for row, score in zip(names.tolist(), scores.tolist())]
    if found:
        columns = zip(*found)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "window", "id", "score"])
