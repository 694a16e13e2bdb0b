"""A text corpus from raw documents: five stages, each over all that the last one kept.

Every stage takes ``(spark, documents, tables_dir)`` and returns a table that is
written before the next stage reads it. All but the last return the columns
they are given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.llm import decontaminate, jobs, language, mixing, simhash, surrogates
from feedkeeper.plans.tables import read_table
from feedkeeper.sinks.store import written


def keep_identified(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a language: those whose text is NULL or has no letter."""
    model = language.train(documents)
    if not model.families:  # no row has a label to learn from
        return documents.where(F.col("text").rlike(r"\p{L}"))
    found = language.predictor(spark, model)(F.col("text"))
    return documents.where(found["lang_pred"] != language.UNDETERMINED)


def keep_one_of_near_duplicates(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id, if any has one."""
    return simhash.first_of_near_duplicates(documents, shingle_words=3, max_bits=3)


def drop_contaminated(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold 10 consecutive words of a benchmark item.

    Documents are told apart by their text, as ids can be missing or repeated.
    """
    digest = F.md5(F.col("text").cast("binary"))
    leaks = decontaminate.find_leaks(documents.select(digest.alias("doc_id"), "text"), read_table(spark, tables_dir, "benchmark"))
    found = leaks.where("n_hit > 0").select(F.col("doc_id").alias("leaking"))
    return documents.join(found, digest == found["leaking"], "left_anti")


def hide_personal_data(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by surrogates; no document is dropped."""
    return surrogates.replace_personal_data(documents, jobs.surrogate_key())


def mix_to_target_weights(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of the mix, with ``taken``: how many of their words it takes, repeats counted."""
    sized = documents.select("doc_id", "source", F.array("source").alias("sources"), jobs.word_count("text").alias("size"),
                             F.struct(*[c for c in documents.columns if c != "taken"]).alias("document"))
    quotas = {source: target for source, _, target in jobs.source_targets(sized)}
    return mixing.mix_sources(sized, quotas).where("taken > 0").select("document.*", "taken")


STAGES = [
    ("language", keep_identified),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_contaminated),
    ("personal data", hide_personal_data),
    ("mix", mix_to_target_weights),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    documents = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        documents = written(stage(spark, documents, tables_dir), name.replace(" ", "_"))
    return documents
