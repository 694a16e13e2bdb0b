"""Document fingerprints from spot signatures, in SQL functions only.

A spot is a place where content follows a very common word. Its signature is
that common word with the next content words. Navigation, captions and markup
hold few common words, so the signatures describe the prose of a document.
For languages whose common words aren't listed, one word in eight, chosen by its
hash, is treated like a common word that is also content.
Sets are compared by their Jaccard likeness. Documents are partitioned by the
number of their signatures: sets whose sizes differ too much can't be alike.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedkeeper.sinks.store import written

#: The most common words of English, German, French, Spanish, Italian, Portuguese and Dutch prose.
COMMON_WORDS = (
    "the of and to in is that it was for on are as with at be this have from or by an a "
    "der die das und ist von den zu mit auf des dem nicht ein eine "
    "le la les et est un une du en que qui dans pour au "
    "el los las y por con su al se "
    "il di che e o os uma do da não het een van dat"
).split()

#: One in this many words is an anchor in any language.
ANCHOR_SHARE = 8


def with_signatures(documents: DataFrame, text_col: str = "text", name: str = "signatures") -> DataFrame:
    """Add the sorted set of the text's spot signatures, as 32-bit hashes.

    The start of the text counts as a common word, so every text with a content
    word has a signature. NULL texts and texts without content words have none.
    An existing column ``name`` is replaced.
    """
    common = "(" + ", ".join(f"'{w}'" for w in COMMON_WORDS) + ")"
    words = documents.withColumn("_words", F.expr(
        f"regexp_extract_all(lower(coalesce(`{text_col}`, '')), '[\\\\p{{L}}\\\\p{{N}}]+', 0)"))
    content = words.withColumn("_content", F.expr(
        "filter(zip_with(concat(array(''), _words), _words, (before, word) -> struct(before, word)), "
        f"x -> x.word IS NOT NULL AND x.word NOT IN {common})"))
    chains = (
        "zip_with(_content, slice(_content, 2, greatest(size(_content) - 1, 0)), (x, next) -> "
        f"IF(x.before = '' OR x.before IN {common} OR xxhash64(x.before) % {ANCHOR_SHARE} = 0, "
        "cast(shiftright(xxhash64(x.before, x.word, next.word), 32) AS int), NULL))")
    return content.withColumn(name, F.expr(f"array_sort(array_distinct(filter({chains}, h -> h IS NOT NULL)))")).drop(
        "_words", "_content")


def as_string(signatures: str) -> Column:
    """A set of signatures as text: equal sets give equal strings."""
    return F.expr(f"array_join(transform({signatures}, h -> lower(hex(h & 4294967295L))), ' ')")


def likeness(a: str, b: str) -> Column:
    """The Jaccard likeness of two signature columns, 0 to 1; two empty sets are alike."""
    shared = f"size(array_intersect({a}, {b}))"
    return F.expr(f"CASE WHEN size({a}) + size({b}) = 0 THEN 1D WHEN size({a}) = 0 OR size({b}) = 0 THEN 0D "
                  f"ELSE {shared} / (size({a}) + size({b}) - {shared}) END").cast("double")


def near_pairs(documents: DataFrame, threshold: float = 0.8, id_col: str = "doc_id",
               text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """All pairs of signature sets with a likeness of ``threshold`` or more.

    Returns ``classes`` (``doc_id``, ``class_id``: the smallest id with the same
    set) and ``pairs`` (``a``, ``b``, ``likeness``, a below b) between classes,
    so copies aren't paired with each other. Documents without signatures form
    one class and no pair. Rows with a NULL id are left out.

    Two sets can only reach the threshold if they share one of their few rarest
    signatures (how few follows from the set's size), so only those are joined,
    within and between neighbouring partitions of set sizes.
    """
    prints = written(
        with_signatures(documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
                        .where("doc_id IS NOT NULL")).select("doc_id", "signatures"), "signatures")
    sets = written(prints.groupBy("signatures").agg(F.min("doc_id").alias("class_id")), "signature_sets")
    classes = prints.join(sets, "signatures").select("doc_id", "class_id")

    each = sets.select("class_id", F.size("signatures").alias("n"), F.explode("signatures").alias("signature"))
    counts = each.groupBy("signature").agg(F.count("*").alias("in_sets"))
    prefix = F.expr(f"slice(array_sort(collect_list(struct(in_sets, signature))), 1, "
                    f"cast(first(n) - ceil(first(n) * {threshold}D - 1e-9) + 1 AS int))")
    rare = written(
        each.join(counts, "signature").groupBy("class_id").agg(prefix.alias("rare"), F.first("n").alias("n"))
        .select("class_id", "n", F.floor(F.log("n") / -math.log(threshold)).alias("part"), F.explode("rare.signature").alias("signature")),
        "rare_signatures")
    # The larger set of a pair lies in the same partition or the next.
    left = rare.select(F.col("class_id").alias("a"), F.col("n").alias("n_a"), "signature",
                       F.explode(F.array("part", F.expr("part + 1"))).alias("part"))
    right = rare.select(F.col("class_id").alias("b"), F.col("n").alias("n_b"), "signature", "part")
    near = left.join(right, ["signature", "part"]).where(
        f"(n_a < n_b OR n_a = n_b AND a < b) AND n_a >= n_b * {threshold}D - 1e-9").select("a", "b").distinct()
    pairs = (
        near.join(sets.select(F.col("class_id").alias("a"), F.col("signatures").alias("s")), "a")
        .join(sets.select(F.col("class_id").alias("b"), F.col("signatures").alias("t")), "b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), likeness("s", "t").alias("likeness"))
        .where(F.col("likeness") >= threshold))
    return classes, pairs
