"""Column expressions for message text: decoding, splitting, cleaning.

Everything here returns a ``Column`` built from Spark's own functions, so it
runs inside whole-stage code generation. The one exception is decoding from a
charset that Spark's ``decode`` does not accept by default, which goes through
an Arrow UDF (see :mod:`feedkeeper.functions.charsets`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "﻿"
REPLACEMENT_CHAR = "�"


def java_quote(literal: str) -> str:
    """Quote a literal for a Java regular expression, as ``Pattern.quote`` does."""
    return "\\Q" + literal.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def decode_utf8(value: Column) -> Column:
    """Bytes to UTF-8 text; each maximal ill-formed subsequence becomes one U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def is_valid_utf8(value: Column) -> Column:
    """True when the bytes are well-formed UTF-8."""
    return F.is_valid_utf8(value.cast("string"))


def decode_text(value: Column, charset: str = "UTF-8") -> Column:
    """Bytes to text in ``charset``, replacing undecodable bytes with U+FFFD."""
    if charset.replace("_", "-").upper() in ("UTF-8", "UTF8"):
        return decode_utf8(value)
    from feedkeeper.functions.charsets import decode_with_charset

    return decode_with_charset(value, charset)


def strip_leading_bom(token: Column) -> Column:
    """A token that starts with U+FEFF loses every leading U+FEFF and is cut at the next one."""
    return F.when(
        token.startswith(BOM), F.regexp_extract(token, "^﻿+([^﻿]*)", 1)
    ).otherwise(token)


def split_strip_bom(text: Column, separator: str) -> Column:
    """Split ``text`` on the literal ``separator`` and clean the tokens.

    Empty pieces are dropped, except a trailing one of a non-empty text (a text
    that ends with the separator keeps one empty last token); an empty text gives
    no tokens; BOM-led tokens are cleaned by :func:`strip_leading_bom`. NULL in,
    NULL out. The text is split once: a trailing empty piece exists exactly when
    the text ends with the separator.
    """
    pieces = F.split(text, F.lit(java_quote(separator)), -1)
    non_empty = F.filter(pieces, lambda p: p != F.lit(""))
    tail = F.when(text.endswith(F.lit(separator)), F.array(F.lit(""))).otherwise(
        F.array().cast("array<string>")
    )
    return F.transform(F.concat(non_empty, tail), strip_leading_bom)


def blank_to_null(value: Column) -> Column:
    """Empty text becomes NULL, as the target database stores it; all else is kept."""
    return F.nullif(value, F.lit(""))


def count_char(text: Column, char: str) -> Column:
    """Number of occurrences of one character in ``text``."""
    return F.char_length(text) - F.char_length(F.replace(text, F.lit(char), F.lit("")))


def digits_number(text: Column) -> Column:
    """An orderable form of an all-ASCII-digit text, compared as a number.

    Returns ``struct(digits, value)`` where ``value`` is the text without leading
    zeros ("0" for zero) and ``digits`` its length, so struct ordering is numeric
    ordering for numbers of any length; NULL for text that is not all digits.
    """
    stripped = F.regexp_replace(text, "^0+(?=.)", "")
    return F.when(
        text.rlike(r"^[0-9]+\z"),
        F.struct(F.char_length(stripped).alias("digits"), stripped.alias("value")),
    )


def parse_send_time(text: Column) -> Column:
    """Parse a sender's time stamp to a UTC instant, or NULL.

    Accepted: ``yyyy-MM-dd HH:mm:ss`` and ``yyyyMMddHHmmss`` (both UTC), and ISO
    8601 ``yyyy-MM-ddTHH:mm:ss[.fraction](Z|+hh:mm)``. Other text gives NULL. The
    UTC forms are parsed with an explicit offset, so the session time zone does
    not matter.
    """
    plain = F.when(
        text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
        F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX")),
    )
    compact = F.when(
        text.rlike(r"^\d{14}$"),
        F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit("yyyyMMddHHmmssXXX")),
    )
    iso = F.when(
        text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX")),
    )
    return F.coalesce(plain, compact, iso)


def utc_date(instant: str) -> Column:
    """The UTC date of a timestamp column, whatever the session's time zone."""
    return F.expr(f"date_from_unix_date(cast(floor(unix_micros({instant}) / 86400000000) AS int))")
