"""Decoding messages and cutting the XML payload out of its envelope.

The envelope is never parsed as XML: the payload is the text between two
literal markers, found by splitting as the sender's splitter does (empty
pieces dropped, byte-order marks stripped from token starts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkeeper.functions import text as tx
from feedkeeper.layout import CREW_LAYOUT, FeedLayout


def decode_messages(df: DataFrame, col: str = "value", charset: str = "UTF-8",
                    out: str = "text") -> DataFrame:
    """Add ``out``: the bytes of ``col`` decoded in ``charset``.

    Ill-formed bytes become U+FFFD, one per maximal ill-formed subpart; BOMs,
    white space, line ends and case are kept.
    """
    return df.withColumn(out, tx.decode_text(F.col(col), charset))


def split_strip_bom(df: DataFrame, col: str = "text", separator: str = CREW_LAYOUT.open_marker,
                    out: str = "tokens") -> DataFrame:
    """Add ``out``: ``col`` split on a literal separator, see :func:`text.split_strip_bom`."""
    return df.withColumn(out, tx.split_strip_bom(F.col(col), separator))


def open_envelopes(df: DataFrame, layout: FeedLayout = CREW_LAYOUT, col: str = "text") -> DataFrame:
    """Add ``payload`` and ``envelope_ok`` from the message text in ``col``.

    payload: the second token of the split on the opening marker, split again on
    the closing marker, first token; NULL when a token is missing. With several
    envelopes only the first counts; without a closing marker the rest of the
    text is the payload.

    envelope_ok: both splits gave exactly two tokens; never NULL. A false flag
    is a warning only.

    Each split is computed once: the token arrays are separate projections that
    the optimizer does not inline into their several uses.
    """
    outer = "_outer_tokens"
    inner = "_inner_tokens"
    staged = df.withColumn(outer, tx.split_strip_bom(F.col(col), layout.open_marker))
    staged = staged.withColumn(inner, tx.split_strip_bom(F.get(F.col(outer), 1), layout.close_marker))
    return (
        staged.withColumn("payload", F.get(F.col(inner), 0))
        .withColumn(
            "envelope_ok",
            F.coalesce((F.size(F.col(outer)) == 2) & (F.size(F.col(inner)) == 2), F.lit(False)),
        )
        .drop(outer, inner)
    )


def unwrap_envelope(df: DataFrame, layout: FeedLayout = CREW_LAYOUT, col: str = "text") -> DataFrame:
    """Add ``payload``, the XML between the envelope's markers (NULL when absent)."""
    return open_envelopes(df, layout, col).drop("envelope_ok")


def check_envelope(df: DataFrame, layout: FeedLayout = CREW_LAYOUT, col: str = "text") -> DataFrame:
    """Add ``payload`` and the warning flag ``envelope_ok``; loading never stops on it."""
    return open_envelopes(df, layout, col)
