"""Language identification in two steps: language family, then language.

Texts become counts of hashed three-byte sequences of their letters. Linear
support vector machines tell each family from the others; within a family, one
machine per pair of languages votes. Related languages, which share most of
their spelling, are thus only separated by what tells them apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Family of each language code; a code that isn't listed is a family of its own.
FAMILIES = {
    "germanic": "da de en fy is lb nl no nb nn sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "finnic": "et fi",
    "turkic": "az kk ky tr tt uz",
    "indic": "bn gu hi mr ne pa ur",
}
_FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
_BITS = 13
#: Letters lower-cased, other ASCII characters as blanks.
_LETTERS = bytes(b if b >= 0x80 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))
_PART = 1 << 20


def has_letter(text: str) -> bool:
    """Whether any character is a letter; raised, circled and Roman numerals aren't."""
    return any(map(str.isalpha, text))


def features(text: str) -> np.ndarray:
    """The relative frequencies of a text's letter sequences, damped by a root, as a unit vector."""
    data, counts = text.encode("utf-8", "replace").translate(_LETTERS), np.zeros(1 << _BITS)
    for at in range(0, len(data), _PART):
        b = np.frombuffer(b" " + data[at:at + _PART + 1] + b" ", np.uint8).astype(np.uint32)
        code = b[:-2] << 16 | b[1:-1] << 8 | b[2:]
        code = code[(b[1:-1] != 32) | (b[2:] != 32)]
        counts += np.bincount(code * np.uint32(2654435761) >> np.uint32(32 - _BITS), minlength=1 << _BITS)
    counts = np.sqrt(counts)
    return counts / max(np.sqrt(counts @ counts), 1e-9)


@dataclass
class LanguageModel:
    """Weights of the family machines and of the pairwise machines inside each family."""

    families: dict[str, list[str]]
    family_weights: dict[str, np.ndarray]
    pair_weights: dict[tuple[str, str], np.ndarray]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and a confidence from 0 to 1; ``und`` and 0 for a text without a letter."""
        if text is None or not has_letter(text) or not self.families:
            return UNDETERMINED, 0.0
        x = np.r_[features(text), 1.0]
        margins = {f: float(w @ x) for f, w in self.family_weights.items()}
        family = max(sorted(self.families), key=lambda f: margins.get(f, 0.0))
        sure = _chance(margins.get(family, np.inf))
        languages = self.families[family]
        votes = dict.fromkeys(languages, 0.0)
        for a, b in combinations(languages, 2):
            chance = _chance(float(self.pair_weights[a, b] @ x))
            votes[a] += chance
            votes[b] += 1 - chance
        best = max(languages, key=votes.get)
        return best, sure * votes[best] / max(len(languages) - 1, 1) if len(languages) > 1 else sure


def _chance(margin: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(4 * margin, -30, 30))))


def train(labelled: DataFrame, per_language: int = 1000, id_col: str = "doc_id", text_col: str = "text",
          lang_col: str = "lang") -> LanguageModel:
    """Fit the machines on about ``per_language`` documents of each language.

    The documents are chosen by a hash of their id and text, so the same table
    gives the same model, and missing or repeated ids don't matter. Rows that
    repeat both count once. Rows without a language or a letter are not learned
    from. A table without usable rows gives a model that answers ``und``.
    """
    rows = labelled.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"),
                           F.col(lang_col).alias("lang")).where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    draw = F.xxhash64("id", "text")
    sizes = {lang: n for lang, n in rows.select("lang", draw).distinct().groupBy("lang").count().collect()}
    share = draw.bitwiseAND(F.lit(1048575)) / F.lit(1048576.0)
    wanted = F.lit(False)
    for lang, n in sizes.items():
        wanted = wanted | ((F.col("lang") == lang) & (share < per_language / n))

    def vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [(lang, _packed(features(text)))
                     for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                     if has_letter(text)]
            langs, data = zip(*pairs) if pairs else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(data, pa.binary())], ["lang", "x"])

    sample = sorted(map(tuple, rows.where(wanted).distinct().select("text", "lang").mapInArrow(
        vectors, "lang string, x binary").collect()))
    langs = np.array([lang for lang, _ in sample])
    x = np.zeros((len(sample), 1 << _BITS), np.float32)
    for i, (_, vector) in enumerate(sample):
        places, values = np.frombuffer(vector, np.uint16).reshape(2, -1)
        x[i, places] = values.view(np.float16)
    del sample
    families: dict[str, list[str]] = {}
    for lang in sorted(set(langs.tolist())):
        families.setdefault(_FAMILY.get(lang, lang), []).append(lang)
    family = np.array([_FAMILY.get(lang, lang) for lang in langs.tolist()])
    return LanguageModel(
        families,
        {f: _machine(x, family == f, family != f) for f in families if len(families) > 1},
        {(a, b): _machine(x, langs == a, langs == b)
         for known in families.values() for a, b in combinations(known, 2)})


def _packed(vector: np.ndarray) -> bytes:
    """The places and values that aren't 0, as 16-bit numbers: all that the driver gets of a text."""
    places = np.flatnonzero(vector)
    return places.astype(np.uint16).tobytes() + vector[places].astype(np.float16).tobytes()


def _machine(x: np.ndarray, positive: np.ndarray, negative: np.ndarray, penalty: float = 1e-4,
             steps: int = 120) -> np.ndarray:
    """A linear support vector machine (squared hinge loss), by accelerated gradient steps.

    Both classes weigh the same, whatever their sizes; rows of neither weigh
    nothing. The last weight is the bias.
    """
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = (positive * 0.5 / max(positive.sum(), 1) + negative * 0.5 / max(negative.sum(), 1)).astype(np.float32)
    w = before = np.zeros(x.shape[1] + 1, np.float32)
    for step in range(steps):
        v = w + step / (step + 3) * (w - before)
        slack = np.maximum(1 - y * (x @ v[:-1] + v[-1]), 0) * y * share
        slope = penalty * v - 2 * np.r_[slack @ x, slack.sum()]
        before, w = w, v - slope.astype(np.float32) / 4
    return w


def predictor(spark: SparkSession, model: LanguageModel) -> Callable[[Column], Column]:
    """A column function: the ``lang_pred`` and ``score`` of a text column, as a struct."""
    sent = spark.sparkContext.broadcast(model)

    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([sent.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    return F.pandas_udf(predict, "lang_pred string, score double")


def identify(documents: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for each input row.

    The whole text is read. NULL texts and texts without a letter are ``und``
    with score 0. Only the text decides; other columns are ignored.
    """
    found = predictor(documents.sparkSession, model)(F.col(text_col))
    return documents.select(F.col(id_col).alias("doc_id"), found.alias("found")).select("doc_id", "found.*")
