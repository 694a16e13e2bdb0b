"""Spelling variants: words one letter apart, and for each the common word it seems to stand for.

Words are laid out as matrices of code points, one row per word, and compared
block against block. Two words are one letter apart if their common start and
their common end together reach the length of the longer one, less one letter.
Such words share their first or their last half, so only blocks of words that
share a half are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkeeper.sinks.store import written

#: Latin letters, those with accents included.
LETTERS = "A-Za-zÀ-ÿ"
#: Words in a block, and the greatest number of code points in its matrix.
BLOCK, CELLS = 128, 1_000_000
#: Words that share a half are compared in one task up to this many; larger groups are cut into parts.
PART_WORDS = 8192


def count_words(documents: DataFrame, least_letters: int = 6, least_count: int = 5, text_col: str = "text",
                letters: str = LETTERS) -> DataFrame:
    """``(word, n)``: runs of ``letters`` with A-Z lower-cased, and how often they occur in all texts.

    Shorter and rarer words are left out. NULL and empty texts hold no words;
    repeated rows count each time.
    """
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"[{letters}]{{{least_letters},}}"), F.lit(0))
    # As written first: there are far fewer different words than words.
    as_written = documents.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return as_written.groupBy(F.translate("word", upper, lower).alias("word")).agg(F.sum("n").alias("n")).where(
        F.col("n") >= least_count)


def spelling_variants(words: DataFrame, ratio: float = 5, part_words: int = PART_WORDS) -> DataFrame:
    """Find each word's more common spelling among the words that are one letter apart.

    ``words`` has one row ``(word, n)`` per word. Words are near if exactly one
    letter is inserted, deleted or replaced. ``form`` is the near word with the
    greatest count ``form_n`` (of equal ones the first in code-point order) if
    that is at least ``ratio`` (more than 1) times the word's own; else both are
    NULL. ``root`` is the end of the chain of forms, the word itself without
    one. ``n_near`` counts the near words. Rows with a NULL or empty word or a
    NULL count are left out, as are other columns.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or chains of forms could turn in circles")
    words = written(words.where("word != '' AND n IS NOT NULL").select("word", F.col("n").cast("long").alias("n")), "words")
    near = near_words(words, part_words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("top"))
    common = F.col("top.n") * -1 >= F.col("n") * ratio
    found = written(words.join(near, "word", "left").select(
        "word", F.when(common, F.col("top.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("top.n")).alias("form_n")), "word_forms")
    roots = _ends_of_chains(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _ends_of_chains(steps: DataFrame) -> DataFrame:
    """Follow ``(word, root)`` to the last root. Each round doubles how far a row has come."""
    steps = written(steps, "word_roots")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                  F.col("next").isNotNull().alias("moved")), "word_roots")
        steps = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return steps


def near_words(words: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """``(word, near, near_n)``: every pair of distinct words one letter apart, once in each direction."""
    # A pair is looked for under the length of its longer word: as that one, and as the shorter one.
    sized = words.select("word", "n", F.explode(F.array(F.char_length("word"), F.char_length("word") + 1)).alias("length"))
    halves = sized.select("word", "n", "length", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.expr("left(word, length div 2)").alias("half")),
        F.struct(F.lit(1).alias("side"), F.expr("right(word, length div 2)").alias("half")))).alias("at")).select(
        "word", "n", "length", "at.side", F.xxhash64("length", "at.side", "at.half").alias("half"))
    large = halves.groupBy("half").agg(F.ceil(F.count("*") / part_words).alias("parts")).where("parts > 1")
    parted = halves.join(large, "half", "left").select(
        "*", F.expr("CAST(IF(parts IS NULL, 0, pmod(xxhash64(word), parts)) AS int) AS part"))
    # Each part of a large group meets itself and every other part.
    tiles = parted.select("*", F.expr("explode(sequence(0, CAST(coalesce(parts, 1) AS int) - 1)) AS other")).selectExpr(
        "length", "side", "xxhash64(half, least(part, other), greatest(part, other)) AS tile", "part", "part = other AS own",
        "word", "n")
    return tiles.repartition("tile").sortWithinPartitions("length", "side", "tile").mapInArrow(
        _compare, "word string, near string, near_n long")


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the words of each tile; the rows of a tile follow each other."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        tile = rows["tile"].to_numpy()
        # The last tile may go on in the next batch.
        other = np.flatnonzero(tile != tile[-1]) if len(tile) else tile
        cut = int(other[-1]) + 1 if len(other) else 0
        yield from _near_in(rows[:cut])
        held = rows[cut:]
    if held is not None:
        yield from _near_in(held)


def _near_in(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    if not len(rows):
        return
    rows = rows.combine_chunks()
    words, n = np.array(rows["word"].to_pylist(), object), rows["n"].to_numpy()
    length, side, tile, part, own = (rows[c].to_numpy() for c in ("length", "side", "tile", "part", "own"))
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    blocks, at = [], 0
    while at < len(words):  # fewer of very long words
        size = max(1, min(BLOCK, CELLS // int(length[min(at + BLOCK, len(words)) - 1])))
        blocks.append(slice(at, at + size))
        at += size
    points = [(_points(words[b]), _points([w[::-1] for w in words[b]])) for b in blocks]
    a, b = [], []

    def compare(i: int, j: int) -> None:
        x, y = blocks[i], blocks[j]
        start, end = (_common(p, q) for p, q in zip(points[i], points[j]))
        longer = np.maximum(sizes[x][:, None], sizes[y])
        near = (start + end >= longer - 1) & (tile[x][:, None] == tile[y]) & (longer == length[x][:, None])
        # Equal words, and pairs that their first half has already brought together, don't count.
        near &= (start < longer) & ((side[x] == 0)[:, None] | (start < longer // 2))
        # Words of one part are compared in that part's own tile only.
        near &= own[x][:, None] | (part[x][:, None] != part[y])
        if i == j:
            near = np.triu(near, 1)
        left, right = np.nonzero(near)
        a.append(left + x.start)
        b.append(right + y.start)

    for i in range(len(blocks)):
        last = tile[min(blocks[i].stop, len(tile)) - 1]
        for j in range(i, len(blocks)):
            if j > i and tile[blocks[j].start] != last:
                break
            compare(i, j)
    a, b = np.concatenate(a), np.concatenate(b)
    for at in range(0, len(a), 50_000):
        left, right = a[at:at + 50_000], b[at:at + 50_000]
        one, two = np.r_[left, right], np.r_[right, left]
        yield pa.RecordBatch.from_arrays(
            [pa.array(words[one], pa.string()), pa.array(words[two], pa.string()), pa.array(n[two])], ["word", "near", "near_n"])


def _points(words: Iterable[str]) -> np.ndarray:
    """A matrix of code points, with a row per word and zeros after shorter words."""
    rows = np.array(list(words), str)
    return rows.view(np.uint32).reshape(len(rows), -1)


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each row of ``a`` and of ``b``, how many of their first code points are equal."""
    same = np.ones((len(a), len(b)), bool)
    count = np.zeros(same.shape, np.int32)
    for x, y in zip(a.T, b.T):
        same &= (x[:, None] == y) & (x != 0)[:, None]
        if not same.any():
            break
        count += same
    return count
