"""Ready jobs over a folder of Parquet tables, each a function of (spark, tables_dir)."""

from __future__ import annotations

import os
import secrets
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.llm import (
    archive,
    bpe,
    decontaminate,
    language,
    mixing,
    repeats,
    simhash,
    surrogates,
    token_counts,
    url_rules,
)
from feedkeeper.plans.tables import read_table
from feedkeeper.sinks.store import new_run_dir, written

TOKEN_LIMIT = 512
#: Hosts and paths whose verdict is known.
URL_RULES = (
    (url_rules.ALLOW, "com/"),
    (url_rules.BLOCK, "example.com/en/"),
    (url_rules.ALLOW, "www.example.com/en/"),
    (url_rules.BLOCK, "net/es/"),
    (url_rules.BLOCK, "net/fr/"),
)
WORDS = r"[^\\x20\\x09-\\x0D]+"


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is left without passages of 20 words that occur earlier."""
    return repeats.remove_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold 10 consecutive words of a benchmark item."""
    leaks = decontaminate.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return leaks.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near duplicates."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE tokens of each document, from a cache that starts empty."""
    counts = token_counts.count_tokens(
        read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        new_run_dir(spark, "token_counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-level BPE tokens of each document, and digests of them and of the text that they decode to."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    decoded = bpe.decode_ids(bpe.encode_texts(read_table(spark, tables_dir, "documents"), tokenizer), tokenizer)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def archive_web_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC records and list the records read back."""
    pages = read_table(spark, tables_dir, "pages")
    kind = dict(pages.dtypes)["page_id"]
    return archive.archive_pages(pages, new_run_dir(spark, "archives"), datetime.now(UTC)).select(
        F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document; a quarter of them is held out from learning."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.expr("crc32(cast(cast(doc_id AS string) AS binary)) % 4 = 2")
    model = language.train(documents.where(~held_out))
    return language.identify(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def mix_document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words to take of each document so that the sources meet their target weights."""
    sized = written(read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", F.array("source").alias("sources"), word_count("text").alias("size")), "sized")
    targets = source_targets(sized)
    mixed = mixing.mix_sources(sized, {s: t for s, _, t in targets})
    by_source = spark.createDataFrame(targets, "_source string, source_size long, target double")
    return mixed.join(by_source, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "size", "source_size", "target", "taken")


def word_count(text: str):
    return F.expr(f"cast(coalesce(regexp_count({text}, '{WORDS}'), 0) AS long)")


def source_targets(sized: DataFrame) -> list[tuple[str | None, int, float]]:
    """Source, size and target in words: weights 1, 2, 3, repeating, in order of the names, NULL last."""
    sizes = {source: int(n) for source, n in sized.groupBy("source").agg(F.sum("size")).collect()}
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = mixing.capped_targets(sizes, {s: i % 3 + 1 for i, s in enumerate(names)}, sum(sizes.values()))
    return [(s, sizes[s], float(targets[s])) for s in names]


def filter_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block each page by its url."""
    return url_rules.filter_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict")


def replace_document_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text with personal data replaced by surrogates."""
    return surrogates.replace_personal_data(
        read_table(spark, tables_dir, "documents").select("doc_id", "text"), surrogate_key())


def surrogate_key() -> str:
    """The secret that surrogates depend on: SURROGATE_KEY, or a random one for this run if that isn't set."""
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)
