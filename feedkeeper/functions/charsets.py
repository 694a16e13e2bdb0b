"""Decoding from charsets that Spark's ``decode`` refuses by default.

Spark only accepts a short list of charsets in ``decode`` and raises on
malformed input unless two legacy session settings are changed. Senders that
use a legacy Chinese charset (GB18030, GBK) are decoded here instead, one Arrow
batch at a time, with every undecodable sequence replaced by U+FFFD. The work
stays partitioned by Spark; only the codec call runs in Python.

Texts leave Python a few hundred at a time. As Python strings, those of a whole
batch take several times the room of its bytes.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Values that are held as Python strings at one time.
AT_ONCE = 256


def decode_in_pieces(text: Callable[[bytes], str | None]) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    """A function that gives the ``text`` of each value of Arrow batches, at most ``AT_ONCE`` in one array."""
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for start in range(0, len(values), AT_ONCE):
                some = values.slice(start, AT_ONCE).to_pylist()
                yield pa.array([None if b is None else text(b) for b in some], pa.string())

    return decode


def _decoded(value: Column, text: Callable[[bytes], str | None]) -> Column:
    return F.arrow_udf(decode_in_pieces(text), "string")(value)


def decode_with_charset(value: Column, charset: str) -> Column:
    """Decode bytes in ``charset`` (any Python codec name), replacing bad bytes."""
    name = codecs.lookup(charset).name
    return _decoded(value, lambda b: b.decode(name, "replace"))


def decode_strictly(value: Column, charset: str) -> Column:
    """Decode bytes in ``charset``; NULL where they aren't well-formed in it."""
    name = codecs.lookup(charset).name

    def text(b: bytes) -> str | None:
        try:
            return b.decode(name)
        except UnicodeDecodeError:
            return None

    return _decoded(value, text)
