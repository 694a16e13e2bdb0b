"""URL filtering: rules given by hand, and association rules mined for the rest.

FP-growth finds combinations of URL tokens that occur often among labelled URLs
together with one label. Combinations with enough support and confidence become
rules. A rule is filed under its rarest token; a URL is compared only with the
rules filed under its own tokens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkeeper.functions import sql

ALLOW, BLOCK = "allow", "block"


def with_host_and_path(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host`` and ``path``; both are empty for a NULL url or one without ``://``."""
    url = f"coalesce({sql.ident(url_col)}, '')"
    rest = f"IF(instr({url}, '://') > 0, substr({url}, instr({url}, '://') + 3), '')"
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return pages.withColumns({
        "host": F.expr(f"translate(regexp_extract({rest}, '^[^/?#]*', 0), '{upper}', '{lower}')"),
        "path": F.expr(f"regexp_extract({rest}, '^[^/?#]*([^?#]*)', 1)")})


def with_rule(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Add ``rule`` and ``rule_verdict`` of the longest rule that fits ``host`` and ``path``, else NULL.

    A rule is a verdict and a host with a path prefix, as in ``("block",
    "example.com/en/")``. It fits the host and all its subdomains.
    """
    tests = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        host, _, path = rule.partition("/")
        tests.append(f"WHEN endswith('.' || host, {sql.string('.' + host)}) AND startswith(path, {sql.string('/' + path)}) "
                     f"THEN struct({sql.string(rule)} AS rule, {sql.string(verdict)} AS verdict)")
    found = f"CASE {' '.join(tests)} END" if tests else "CAST(NULL AS struct<rule:string,verdict:string>)"
    return pages.withColumn("_rule", F.expr(found)).withColumns(
        {"rule": F.col("_rule.rule"), "rule_verdict": F.col("_rule.verdict")}).drop("_rule")


def url_tokens() -> str:
    """SQL for the distinct tokens of ``host`` and ``path``: each part of the host, and each path segment
    with its depth. Numbers are one token, whatever their value."""
    segments = "filter(split(path, '/'), s -> s != '')"
    return (f"array_distinct(concat(transform(filter(split(host, '[.]'), s -> s != ''), s -> 'host:' || s), "
            f"transform({segments}, (s, i) -> i || ':' || regexp_replace(s, '[0-9]+', '0'))))")


def mine_rules(labelled: DataFrame, min_support: float = 0.005, min_confidence: float = 0.8) -> DataFrame:
    """Rules ``(tokens, verdict, confidence, support)`` from rows with ``tokens`` and a ``label`` of allow or block.

    ``support`` is the share of labelled rows that hold the tokens and the
    label. A table without labels gives no rules.
    """
    marked = labelled.where("label IS NOT NULL").select(F.expr("concat(tokens, array('label:' || label))").alias("items"))
    if marked.isEmpty():
        return labelled.sparkSession.createDataFrame(
            [], "tokens array<string>, verdict string, confidence double, support double")
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(marked)
    return model.associationRules.where("consequent[0] LIKE 'label:%'").selectExpr(
        "array_sort(antecedent) AS tokens", "substr(consequent[0], 7) AS verdict", "confidence", "support")


def judge(tokens: DataFrame, rules: DataFrame) -> DataFrame:
    """``(tokens, mined_verdict)`` for each distinct token set that some rule fits.

    The most confident rule decides, then the one with more support, then
    ``block`` before ``allow``.
    """
    each = rules.withColumn("token", F.explode("tokens"))
    spread = each.groupBy("token").agg(F.count("*").alias("n"))
    filed = each.join(spread, "token").groupBy("tokens", "verdict", "confidence", "support").agg(
        F.min_by("token", F.struct("n", "token")).alias("token")).withColumnRenamed("tokens", "needed")
    held = tokens.select("tokens").distinct().withColumn("token", F.explode("tokens"))
    return held.join(filed, "token").where("size(array_except(needed, tokens)) = 0").groupBy("tokens").agg(
        F.max_by("verdict", F.struct("confidence", "support", "verdict")).alias("mined_verdict"))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], otherwise: str = ALLOW,
                url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to each page.

    Where a given rule fits, it decides, and its verdict labels the url. From
    these labels association rules are mined, which judge all other urls; a url
    that no rule fits gets ``otherwise``. Existing columns of these names are
    replaced. Pages without a host hold no tokens and get ``otherwise``.
    """
    ruled = with_rule(with_host_and_path(pages, url_col), rules).withColumn("tokens", F.expr(url_tokens()))
    mined = judge(ruled.where("rule IS NULL"), mine_rules(ruled.select("tokens", F.col("rule_verdict").alias("label"))))
    return ruled.join(mined, "tokens", "left").withColumn(
        "verdict", F.coalesce("rule_verdict", "mined_verdict", F.lit(otherwise))).drop(
        "tokens", "rule_verdict", "mined_verdict")
