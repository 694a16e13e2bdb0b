"""Token counts kept in a cache that is keyed by digests of text and tokenizer.

A text is encoded once per tokenizer version, however often it occurs in a
table or in later tables. The cache is a folder of Parquet files that only grows.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CACHE_SCHEMA = "tokenizer string, content string, n_tokens long"
#: A blank before a non-blank always starts a new piece in the byte-level split pattern.
_PIECE = re.compile(r" (?=\S)")
_PIECES_KEPT = 300_000


def count_tokens(documents: DataFrame, tokenizer_path: str, cache: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Tokens of each text as the tokenizer file's library counts them, without added special tokens.

    ``tokenizer_path`` names a ``.json`` file of the tokenizers library or a
    sentencepiece ``.model``, readable where the job is started; Spark sends it
    to the executors. ``cache`` is a folder on storage that Spark can write;
    it is created by the first run. Texts that are missing from it are encoded
    and appended before the result is read.

    Returns ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` per input row. A
    NULL text counts as an empty one. Repeated rows are each returned and
    encoded once. Other columns are ignored.
    """
    spark = documents.sparkSession
    with open(tokenizer_path, "rb") as f:
        version = hashlib.sha256(f.read()).hexdigest()
    spark.sparkContext.addFile(tokenizer_path)
    texts = documents.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    digests = texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                           F.sha2("text", 256).alias("content"))
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)
    stored = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
    missing = texts.select(F.sha2("text", 256).alias("content"), "text").join(stored, "content", "left_anti")
    missing.mapInArrow(_first_of_each, "content string, text string").repartition("content").mapInArrow(
        _encode(tokenizer_path.rpartition("/")[2]), "content string, n_tokens long"
    ).select(F.lit(version).alias("tokenizer"), "content", "n_tokens").write.mode("append").parquet(cache)
    counts = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version).groupBy(
        "content").agg(F.max("n_tokens").alias("n_tokens"))
    return digests.join(counts, "content").select("doc_id", "n_bytes", "n_tokens")


def _first_of_each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the texts that a task has already sent, so a very frequent one isn't moved once per copy."""
    seen = set()
    for batch in batches:
        new = []
        for i, content in enumerate(batch.column(0).to_pylist()):
            if content not in seen:
                seen.add(content)
                new.append(i)
        yield batch.take(pa.array(new, pa.int64()))


def _encode(file: str):
    """Encode each distinct text of a partition; equal texts share one partition."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, seen = token_counter(SparkFiles.get(file)), set()
        for batch in batches:
            new = {}
            for content, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if content not in seen:
                    seen.add(content)
                    new[content] = count(text.as_py())
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(new), pa.string()), pa.array(list(new.values()), pa.int64())], ["content", "n_tokens"])
    return run


def token_counter(path: str) -> Callable[[str], int]:
    """A function that counts a text's tokens with the library that the file belongs to."""
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text))
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    kind = json.loads(tokenizer.to_str())
    split = kind["pre_tokenizer"] or {}
    if kind["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get(
            "use_regex", True) or any(t["lstrip"] or t["rstrip"] or " " in t["content"] for t in kind["added_tokens"]):
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False))
    return _Pieces(tokenizer).count


class _Pieces(dict):
    """Token counts of the pieces that a byte-level tokenizer encodes independently."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, piece: str) -> int:
        if len(self) >= _PIECES_KEPT:
            self.clear()
        n = self[piece] = len(self.tokenizer.encode(" " + piece, add_special_tokens=False))
        return n

    def count(self, text: str) -> int:
        first, *others = _PIECE.split(text)
        return len(self.tokenizer.encode(first, add_special_tokens=False)) + sum(map(self.__getitem__, others))
