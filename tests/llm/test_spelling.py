"""Spelling variants, compared with a look at every pair of words."""

from __future__ import annotations

import random

import pytest

from feedkeeper.llm.spelling import count_words, spelling_variants


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("part_words", [8192, 40])
def test_variants_equal_a_search_of_all_pairs(spark, part_words):
    rng = random.Random(3)
    words = {"".join(rng.choice("abcé") for _ in range(rng.randint(1, 7))) for _ in range(1200)}
    words |= {"x" * 3000, "x" * 3001, "x" * 2999 + "y"}
    n = {w: rng.choice([5, 5, 6, 30, 200, 1100]) for w in sorted(words)}
    near = {w: sorted((v for v in n if one_letter_apart(w, v)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: some[0] if some and n[some[0]] >= 5 * n[w] else None for w, some in near.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    got = spelling_variants(spark.createDataFrame(list(n.items()), "word string, n long"), part_words=part_words).collect()
    assert {tuple(r) for r in got} == {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}
    assert len(got) == len(n)


def test_words_are_counted_over_all_texts(spark):
    texts = ["Straße straße STRAßE, Éclair ", "éclair éclair éclair", None, "", "straße xstraße2short 1"] + ["straße"] * 3
    rows = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    # Only A-Z is lower-cased, so the accented capital stays.
    assert {tuple(r) for r in count_words(rows, 6, 1).collect()} == {
        ("straße", 7), ("Éclair", 1), ("éclair", 3), ("xstraße", 1)}
    assert {tuple(r) for r in count_words(rows, 6, 5).collect()} == {("straße", 7)}


def test_rows_without_word_or_count_are_left_out(spark):
    rows = spark.createDataFrame([(None, 5), ("", 9), ("word", None), ("alone", 7)], "word string, n long")
    assert [tuple(r) for r in spelling_variants(rows).collect()] == [("alone", None, "alone", 7, 0, None)]
    assert spelling_variants(rows.where("false")).count() == 0
    with pytest.raises(ValueError, match="above 1"):
        spelling_variants(rows, ratio=1)
