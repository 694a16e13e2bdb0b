"""Finding benchmark items inside documents with a prefix-filtered set join.

An item is cut into windows of ``window`` words. A document holds a window only
if it holds each of the window's shingles, so one necessary shingle is enough
to find candidates: the rarest in the corpus. Candidates must then leave room
for the whole window before and after the shingle, and are compared word by word.

Documents first drop all shingles that no window needs, by a bitmap of fixed
size (8 MB at most). It never drops a needed shingle, so the result is the same
for any number of items; Spark joins what is left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkeeper.llm.hashing import WordNames, alnum_words, rolling
from feedkeeper.sinks.store import written

BITMAP_BITS = 26
SHINGLE = 3


def find_leaks(documents: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id",
               text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Mark the words of each document that lie in a window of some item.

    Words are lower-cased runs of ASCII letters and digits and non-ASCII
    characters. An item with fewer than ``window`` words, but at least one, is
    one window. Returns ``doc_id``, ``n_words``, ``n_hit`` (words in occurring
    windows) and ``items`` (ids of the items with occurring windows, as sorted
    strings), one row per distinct pair of id and text.

    NULL and wordless texts have no words and match nothing. Items with a NULL
    id mark words but are not listed; items that repeat an id are one item.
    Other columns are ignored.
    """
    parts = written(
        items.select(F.col(item_id_col).cast("string").alias("item_id"), F.col(item_text_col).cast("binary"))
        .distinct().mapInArrow(_item_shingles(window), "item_id string, words array<string>, shingle long, at int"),
        "item_shingles")
    lengths = [n for n, in parts.select(F.least(F.size("words"), F.lit(SHINGLE))).distinct().collect()]
    docs = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    counts = docs.select("text").mapInArrow(_count(_bitmap(parts), lengths), "shingle long, n long").groupBy("shingle").agg(
        F.sum("n").alias("n"))
    rarest = written(
        parts.join(counts, "shingle").groupBy("item_id", "words").agg(
            F.min_by(F.struct("shingle", "at"), F.struct("n", "shingle", "at")).alias("rarest"))
        .select("item_id", "words", "rarest.*"), "rarest_shingles")
    found = docs.mapInArrow(
        _candidates(_bitmap(rarest), lengths, window),
        f"doc_id {dict(docs.dtypes)['doc_id']}, text_hash long, n_words long, "
        "near array<struct<shingle:long,place:int,first:int,around:array<string>>>")
    start = "near.place - at"
    occurs = (f"{start} >= near.first AND {start} + size(words) <= near.first + size(near.around) "
              f"AND slice(near.around, {start} - near.first + 1, size(words)) = words")
    rows = found.select("doc_id", "text_hash", "n_words", F.explode_outer("near").alias("near"))
    return (
        rows.join(rarest, (F.col("near.shingle") == F.col("shingle")) & F.expr(occurs), "left")
        .groupBy("doc_id", "text_hash").agg(
            F.max("n_words").alias("n_words"),
            F.expr(f"collect_set(CASE WHEN words IS NOT NULL THEN struct({start} AS low, size(words) AS n) END)")
            .alias("hits"),
            F.array_sort(F.collect_set("item_id")).alias("items"))
        .select("doc_id", "n_words", F.expr(
            "cast(size(array_distinct(flatten(transform(hits, h -> sequence(h.low, h.low + h.n - 1))))) AS long)")
            .alias("n_hit"), "items"))


def _shingles(names: np.ndarray, n: int) -> np.ndarray:
    return rolling(names, n).view(np.int64)


def _item_shingles(window: int):
    """Each window of each item with each of its shingles and where in the window that starts."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = WordNames()
        for batch in batches:
            rows = []
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = alnum_words(text or b"")
                for start in range(max(len(words) - window, 0) + 1 if words else 0):
                    part = words[start:start + window]
                    # The length tells shingles of short windows from others.
                    hashes = _shingles(names.of(part), min(SHINGLE, len(part)))
                    rows += [(item, [w.decode() for w in part], h, i) for i, h in enumerate(hashes.tolist())]
            item, words, shingle, at = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(item, pa.string()), pa.array(words, pa.list_(pa.string())), pa.array(shingle, pa.int64()),
                 pa.array(at, pa.int32())], ["item_id", "words", "shingle", "at"])
    return run


def _bitmap(shingles: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A test that passes all given shingles and few others; its size doesn't grow with them."""
    mask = (1 << BITMAP_BITS) - 1
    place = f"((shingle & {mask}) + 1)"  # Spark numbers the places of a bitmap from 1
    parts = shingles.groupBy(F.expr(f"bitmap_bucket_number({place})")).agg(
        F.expr(f"bitmap_construct_agg(bitmap_bit_position({place}))")).collect()
    bits = np.zeros((mask + 1) // 8, np.uint8)
    for bucket, part in parts:
        bits[4096 * (bucket - 1):4096 * bucket] = np.frombuffer(part, np.uint8)
    sent = shingles.sparkSession.sparkContext.broadcast(bits)

    def passes(hashes: np.ndarray) -> np.ndarray:
        return sent.value[(hashes & mask) >> 3] >> (hashes & 7).astype(np.uint8) & 1
    return passes


def _needed(words: list[bytes], names: WordNames, passes: Callable, lengths: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and hashes of the shingles, of the lengths in use, that pass the bitmap."""
    hashes = names.of(words)
    for n in lengths:
        of_n = _shingles(hashes, n)
        at = np.flatnonzero(passes(of_n))
        yield at, of_n[at]


def _count(passes: Callable, lengths: list[int]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = WordNames()
        for batch in batches:
            found = [h for text in batch.column(0) for _, h in _needed(alnum_words(text.as_py() or b""), names, passes, lengths)]
            shingle, n = np.unique(np.concatenate([np.empty(0, np.int64), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(shingle), pa.array(n.astype(np.int64))], ["shingle", "n"])
    return run


def _candidates(passes: Callable, lengths: list[int], window: int):
    """Each document with the needed shingles in it and the words around them."""
    kind = pa.list_(pa.struct([("shingle", pa.int64()), ("place", pa.int32()), ("first", pa.int32()),
                               ("around", pa.list_(pa.string()))]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        names = WordNames()
        for batch in batches:
            n_words, hashes, near = [], [], []
            for text in batch.column(1):
                text = text.as_py() or b""
                words = alnum_words(text)
                n_words.append(len(words))
                hashes.append(xxhash.xxh64_intdigest(text))
                near.append([
                    {"shingle": h, "place": i, "first": max(i - window + 1, 0),
                     "around": [w.decode() for w in words[max(i - window + 1, 0):i + window]]}
                    for at, found in _needed(words, names, passes, lengths) for i, h in zip(at.tolist(), found.tolist())])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(hashes, np.uint64).view(np.int64)), pa.array(n_words, pa.int64()),
                 pa.array(near, kind)], ["doc_id", "text_hash", "n_words", "near"])
    return run
