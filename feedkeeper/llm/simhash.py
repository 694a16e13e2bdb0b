"""Near-duplicate documents by SimHash fingerprints, found through a Golay code.

Two 64-bit fingerprints that differ in at most 3 bits agree on one of 4 blocks
of 16 bits; of the other 48 bits, one half differs in at most 1 bit. A half (23
of its 24 bits) is decoded with the perfect [23, 12] Golay code: every 23-bit
word lies within 3 bits of exactly one codeword. A word that differs in 1 bit
lies within 4 bits of the same codeword, and at most 6 codewords lie that near.
So each fingerprint is filed under 8 keys (block, nearest codeword) and looked
up under at most 48, and every pair of near fingerprints meets at a key.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedkeeper.llm.components import connected_components
from feedkeeper.llm.hashing import space_words
from feedkeeper.sinks.store import written

MAX_BITS = 3
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the [23, 12] Golay code.
GENERATOR = 0b101011100011


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits (0 to 3).

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest id in the group. A NULL text or one
    without words has fingerprint 0 and is linked like any other. Rows with a
    NULL id are grouped too but never name a group; a group of such rows alone
    has a NULL component. Other columns are ignored.
    """
    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return _grouped(rows, shingle_words, max_bits).select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def first_of_near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS,
                             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row, with all its columns, of each group that ``near_duplicates`` finds.

    It is the row with the smallest id; rows without an id come last. Among
    rows that share the id, or have none, a digest of the text decides.
    """
    digest = F.md5(F.coalesce(F.col(text_col), F.lit("")).cast("binary"))
    place = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), digest.alias("digest"))
    first = _grouped(documents.select(place.alias("doc_id"), F.col(text_col).alias("text")), shingle_words, max_bits).select(
        F.col("component_id.id").alias("_id"), F.col("component_id.digest").alias("_first")).distinct()
    rows = documents.withColumn("_digest", digest)
    kept = rows.join(first, rows[id_col].eqNullSafe(first["_id"]) & (rows["_digest"] == first["_first"]), "left_semi")
    return kept.dropDuplicates([id_col, "_digest"]).drop("_digest")


def _grouped(documents: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``(doc_id, bits, component_id)`` for each row of ``(doc_id, text)``; ids of any ordered type."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}")
    prints = written(fingerprints(documents, shingle_words), "fingerprints")
    groups = written(prints.groupBy("bits").agg(F.min("doc_id").alias("least")), "fingerprint_groups")
    near = connected_components(near_fingerprints(groups.select("bits"), max_bits))
    members = groups.join(near.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "least", F.coalesce("component", "bits").alias("component"))
    named = members.groupBy("component").agg(F.min("least").alias("component_id"))
    return prints.join(members.join(named, "component").select("bits", "component_id"), "bits").select(
        "doc_id", "bits", "component_id")


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, bits)``: a bit is set if more than half of the text's shingle hashes set it.

    A-Z is lower-cased; words lie between ASCII white space; a shorter text is
    one shingle. Hashes are XXH64 with seed 42 over UTF-8.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [_fingerprint(t.as_py() or b"", shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(bits, np.uint64).view(np.int64))], ["doc_id", "bits"])

    return documents.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        run, f"doc_id {dict(documents.dtypes)['doc_id']}, bits long")


def _fingerprint(text: bytes, n: int) -> int:
    words = space_words(text.lower())
    if not words:
        return 0
    if len(words) <= n:
        return xxhash.xxh64_intdigest(b" ".join(words), 42)
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.r_[0, ends[:-n]].tolist()
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, (ends[n - 1:] - 1).tolist())),
        np.uint64, len(words) - n + 1)
    ones = np.zeros(64, np.int64)
    for part in np.split(hashes, range(65536, len(hashes), 65536)):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def near_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)``, a below b, between distinct ``bits`` that differ in at most ``max_bits`` bits.

    A link can appear more than once. No fingerprint has more than 43,744
    others within 3 bits, so the links grow with the fingerprints, however
    many documents a group of copies has. The join is never a broadcast: Spark
    would judge the keys by the size of the fingerprints, which have up to 48 each.
    """
    filed = prints.mapInArrow(_keys(1), "key long, bits long")
    sought = prints.mapInArrow(_keys(6), "key long, bits long").withColumnRenamed("bits", "other")
    return filed.join(sought.hint("merge"), "key").where(
        (F.col("bits") < F.col("other")) & (_distance("bits", "other") <= max_bits)
    ).select(F.col("bits").alias("a"), F.col("other").alias("b"))


def _distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


@cache
def _decoder() -> tuple[np.ndarray, np.ndarray]:
    """By remainder of a 23-bit word: the errors that lead to the nearest codeword, then to each
    other codeword within 4 bits (0 where there are fewer than 6 in all), and how many there are."""
    patterns = [np.zeros(1, np.int64)]
    for _ in range(4):
        patterns.append(np.unique([x | 1 << b for x in patterns[-1].tolist() for b in range(23) if not x >> b & 1]))
    errors, used = np.zeros((2048, 6), np.int64), np.zeros(2048, np.int64)
    for few in patterns:
        for pattern, at in zip(few.tolist(), _remainder(few).tolist()):
            errors[at, used[at]] = pattern
            used[at] += 1
    return errors, used


def _remainder(words: np.ndarray) -> np.ndarray:
    """Of 23-bit words, as binary polynomials, divided by the generator."""
    for bit in range(22, 10, -1):
        words = np.where(words >> bit & 1, words ^ (GENERATOR << (bit - 11)), words)
    return words


def _keys(most: int):
    """Rows ``(key, bits)`` for the ``most`` nearest codewords of each half beside each block."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        errors, used = _decoder()
        for batch in batches:
            for at in range(0, len(batch), 4096):
                bits = batch.column(0)[at:at + 4096].to_numpy(zero_copy_only=False)
                for key, wanted in _codes(bits.view(np.uint64), errors[:, :most], used):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key[wanted]), pa.array(np.repeat(bits, most)[wanted])], ["key", "bits"])
    return run


def _codes(bits: np.ndarray, errors: np.ndarray, used: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    blocks = [(bits >> np.uint64(16 * i) & np.uint64(0xFFFF)).astype(np.int64) for i in range(4)]
    for i in range(4):
        a, b, c = blocks[:i] + blocks[i + 1:]
        rest = a | b << 16 | c << 32
        for half in (0, 1):
            word = rest >> 24 * half & 0x7FFFFF
            at = _remainder(word)
            key = (word[:, None] ^ errors[at]) | (blocks[i] << 23 | i << 39 | half << 41)[:, None]
            yield key.ravel(), (np.arange(errors.shape[1]) < used[at][:, None]).ravel()
