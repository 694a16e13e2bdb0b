"""BPE encoding and decoding, compared with the library that the tokenizer file belongs to."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from feedkeeper.llm.bpe import NEVER, Encoder, Merges, decode_ids, encode_texts


@pytest.fixture(scope="module")
def path(tokenizers_dir) -> str:
    return os.path.join(tokenizers_dir, "word_bpe_49k.json")


def test_texts_encode_and_decode_as_in_the_library(spark, path):
    from tokenizers import Tokenizer

    rng = random.Random(5)
    texts = [None, "", "  \n ", "It's we'll DON'T stop", "a" * 100_001, "xy" * 40_000, "x<|endoftext|>y <|startoftext|>",
             "ΑΣ ΟΔΟΣ İstanbul", "é  ́a", "\x1c\x1d a\x85b c　d", "\U0001F600\U0001F600 ½ ²3", "...---!!!!!!!!!!!!!!!!!!"]
    texts += ["".join(rng.choice("ab cde'ltsn<|>éİßſ0 ́가") for _ in range(rng.randint(1, 60))) for _ in range(2000)]
    rows = spark.createDataFrame([(i, t, "kept out") for i, t in enumerate(texts)] + [(None, "word", ""), (3, texts[3], "")],
                                 "doc_id long, text string, ids string")
    got = decode_ids(encode_texts(rows, path), path).collect()
    assert len(got) == len(texts) + 2
    library = Tokenizer.from_file(path)
    for row in got:
        text = "word" if row.doc_id is None else texts[row.doc_id] or ""
        assert row.ids == library.encode(text, add_special_tokens=False).ids
        assert row.text == library.decode(row.ids, skip_special_tokens=False)


def test_empty_table_has_no_tokens(spark, path):
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0


def test_neighbours_that_would_merge_are_found():
    vocabulary = {t: i for i, t in enumerate(["a", "b", "c", "ab", "bc", "abc", "aa"])}
    merges = Merges(vocabulary, [("b", "c"), ("a", "b"), ("a", "bc"), ("a", "a")])
    left, right = (np.array([vocabulary[t] for t in some]) for some in (["ab", "aa", "a", "b"], ["c", "a", "aa", "a"]))
    # ab|c is never reached, as b and c merge first; of three a the first two merge.
    assert merges.stay_apart(left, right, NEVER).tolist() == [False, True, False, True]
    assert merges.merge([vocabulary[c] for c in "aabc"]) == [vocabulary["a"], vocabulary["abc"]]


def test_long_and_short_words_merge_alike(path):
    merges, rng = Encoder(path).merges, random.Random(2)
    for _ in range(300):
        letters = [rng.choice(range(60, 90)) for _ in range(rng.randint(1, 40))]
        assert merges.merge(list(letters)) == merges._merge_long(list(letters))


def test_other_kinds_of_tokenizer_are_refused(tokenizers_dir):
    with pytest.raises(ValueError, match="ends of words"):
        Encoder(os.path.join(tokenizers_dir, "byte_bpe_50k.json"))
