"""Mixing sources to target weights, with documents that may belong to several sources.

Documents are counted by membership pattern (the set of their sources). A
min-cost flow routes the patterns' words to the sources' quotas; each further
repetition of a pattern costs more than the last, so repeats are spread as
evenly as the quotas allow. Documents are then taken in an order that a seed fixes.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Documents of a pattern are dealt over so many slots; only one slot is ever put in order.
SLOT_BITS = 16


def capped_targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], total: float,
                   most: float = 3) -> dict[str | None, float]:
    """Share ``total`` by weight; what exceeds ``most`` times a source's size goes to the others by weight."""
    targets, open_ = {}, dict(weights)
    while open_:
        rest, weight = total - sum(targets.values()), sum(open_.values())
        full = [s for s in open_ if rest * open_[s] / weight > most * sizes[s]]
        if not full:
            return targets | {s: rest * w / weight for s, w in open_.items()}
        for s in full:
            targets[s] = most * sizes[s]
            del open_[s]
    return targets


def route(patterns: Mapping[Sequence[int], int], quotas: Sequence[int], most: int = 3) -> dict[Sequence[int], int]:
    """Words to take from each pattern (a tuple of source numbers) so that the quotas are met at least cost.

    The k-th repetition of a pattern costs k - 1 a word, up to ``most``
    repetitions. Where quotas can't all be met, as many words as possible are routed.
    """
    names = list(patterns)
    end = 1 + len(names) + len(quotas)
    edges: list[list[int]] = []  # to, room, cost; the edge after an even one leads back
    out: list[list[int]] = [[] for _ in range(end + 1)]

    def connect(a: int, b: int, room: int, cost: int) -> None:
        for node, edge in ((a, [b, room, cost]), (b, [a, 0, -cost])):
            out[node].append(len(edges))
            edges.append(edge)

    for i, name in enumerate(names, 1):
        for k in range(most):
            connect(0, i, patterns[name], k)
        for source in name:
            connect(i, 1 + len(names) + source, most * patterns[name], 0)
    for source, quota in enumerate(quotas):
        connect(1 + len(names) + source, end, quota, 0)
    level = [0] * (end + 1)  # keeps all costs at 0 or more, for the next search
    while True:
        cost, via, queue = {0: 0}, {}, [(0, 0)]
        done = set()
        while queue:
            far, node = heapq.heappop(queue)
            if node in done:
                continue
            done.add(node)
            for e in out[node]:
                to, room, price = edges[e]
                reach = far + price + level[node] - level[to]
                if room and reach < cost.get(to, reach + 1):
                    cost[to], via[to] = reach, e
                    heapq.heappush(queue, (reach, to))
        if end not in cost:
            break
        level = [old + cost.get(i, max(cost.values())) for i, old in enumerate(level)]
        path, node = [], end
        while node:
            path.append(via[node])
            node = edges[via[node] ^ 1][0]
        flow = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= flow
            edges[e ^ 1][1] += flow
    return {name: sum(edges[e][1] for e in out[i] if edges[e][0] == 0) for i, name in enumerate(names, 1)}


def mix_sources(documents: DataFrame, quotas: Mapping[str | None, float], most: int = 3, seed: int = 0) -> DataFrame:
    """Choose how many words of each document the mix takes.

    ``documents`` has ``doc_id``, ``sources`` (array; a NULL element is a source
    too) and ``size`` in words; other columns are kept, and one named ``taken``
    is replaced. ``taken`` is the number of words to take, repeats counted, at
    most ``most`` times the size. Each pattern's words are met to the word: one
    document, the last in the seeded order, may be taken in part.

    Sources without a quota get none; documents without sources, of size 0 or
    NULL size have ``taken`` 0. Rows that repeat an id and size are taken alike. The driver sees one row
    per membership pattern, never per document.
    """
    names = sorted(quotas, key=lambda s: (s is None, s or ""))
    number = {s: i for i, s in enumerate(names)}
    rows = documents.withColumns({
        "_pattern": F.expr("array_sort(array_distinct(transform(coalesce(sources, cast(array() AS array<string>)), "
                           "s -> coalesce('=' || s, '~'))))"),
        "_size": F.coalesce("size", F.lit(0)).cast("long"),
        "_draw": F.xxhash64(F.lit(seed), F.col("doc_id").cast("string"), F.col("size"))})
    rows = rows.withColumn("_slot", F.expr(f"_draw >> {64 - SLOT_BITS}"))
    found = {tuple(p): int(n) for p, n in rows.groupBy("_pattern").agg(F.sum("_size")).collect()}
    known = {p: tuple(number[s] for s in (None if x == "~" else x[1:] for x in p) if s in number) for p in found}
    merged: dict[tuple[int, ...], int] = {}
    for p, members in known.items():
        merged[members] = merged.get(members, 0) + found[p]
    taken = route(merged, [round(quotas[s]) for s in names], most)
    return _select(rows, found, {p: taken[m] / merged[m] if merged[m] else 0 for p, m in known.items()})


def _select(rows: DataFrame, sizes: Mapping, rates: Mapping) -> DataFrame:
    """Take whole rounds of each pattern, and the rest of its words from the first documents in seeded order."""
    words = []
    for pattern, size in sizes.items():
        taken = round(rates[pattern] * size)
        words.append((list(pattern), taken // size if size else 0, taken % size if size else 0))
    plan = rows.sparkSession.createDataFrame(words, "_pattern array<string>, _rounds long, _rest long")
    # Running sums over slots find the slot in which the rest ends; only its documents are then put in order.
    slots = rows.groupBy("_pattern", "_slot").agg(F.sum("_size").alias("_words"))
    edge = _with_sum_before(slots, "_slot").join(plan, "_pattern").where(
        "_before < _rest AND _rest <= _before + _words").select(
        "_pattern", "_slot", F.expr("_rest - _before").alias("_left"))
    draws = rows.join(edge, ["_pattern", "_slot"]).groupBy("_pattern", "_draw").agg(
        F.sum("_size").alias("_words"), F.max("_left").alias("_left"))
    last = _with_sum_before(draws, "_draw").where("_before < _left AND _left <= _before + _words").select(
        "_pattern", F.col("_draw").alias("_last"), F.expr("(_left - _before) / _words").alias("_part"))
    taken = ("_rounds * _size + CASE WHEN _draw < _last THEN _size "
             "WHEN _draw = _last THEN cast(round(_size * _part) AS long) ELSE 0L END")
    own = [c for c in rows.columns if c not in ("taken", "_pattern", "_size", "_draw", "_slot")]
    # One row per pattern, as the driver has held already: texts beside the rows needn't move.
    ends = {tuple(p): (end, part) for p, end, part in last.collect()}
    cuts = rows.sparkSession.createDataFrame(
        [(p, rounds, *ends.get(tuple(p), (None, None))) for p, rounds, _ in words],
        "_pattern array<string>, _rounds long, _last long, _part double")
    return rows.join(F.broadcast(cuts), "_pattern").select(*own, F.expr(taken).alias("taken"))


def _with_sum_before(rows: DataFrame, order: str) -> DataFrame:
    """Add the words of a pattern's rows that come before each row."""
    before = Window.partitionBy("_pattern").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("_before", F.coalesce(F.sum("_words").over(before), F.lit(0)))
