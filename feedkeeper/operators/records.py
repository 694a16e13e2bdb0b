"""Parsing payloads into nested records and flattening them into rows.

Payloads are parsed once with Spark's ``from_xml`` against a schema derived
from the layout. Every field is declared as an array of strings so that
repeated elements can be concatenated in document order, surrounding spaces
are kept, attributes and namespace prefixes are ignored, and a payload that is
not well-formed XML lands in a corrupt-record column instead of failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedkeeper.functions import sql
from feedkeeper.layout import CREW_LAYOUT, FeedLayout

CORRUPT = "_corrupt_record"
#: Stands for a "<" that is text while a payload is parsed: a character that Unicode keeps free for internal use.
_TEXT_LESS = "\uFDD0"

XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "ignoreSurroundingSpaces": "false",
    "excludeAttribute": "true",
    "ignoreNamespace": "true",
}


def _fields_struct(fields) -> T.StructType:
    return T.StructType([T.StructField(f, T.ArrayType(T.StringType())) for f in fields])


def payload_schema(layout: FeedLayout = CREW_LAYOUT) -> T.StructType:
    """The ``from_xml`` schema: every block and every field may repeat."""
    item = _fields_struct(layout.item_fields)
    return T.StructType(
        [
            T.StructField(layout.header_block, T.ArrayType(_fields_struct(layout.header_fields))),
            T.StructField(layout.parent_block, T.ArrayType(_fields_struct(layout.parent_fields))),
            T.StructField(
                layout.item_block,
                T.ArrayType(T.StructType([T.StructField(layout.item_element, T.ArrayType(item))])),
            ),
            T.StructField(CORRUPT, T.StringType()),
        ]
    )


def _exact_names(payload: str, layout: FeedLayout) -> str:
    """SQL: the payload with every element whose name differs from a declared one in case alone renamed.

    ``from_xml`` would otherwise read it as the declared element.
    """
    # By first letter, so that a tag is compared with few names.
    rest: dict[str, list[str]] = {}
    for name in sorted({layout.header_block, layout.parent_block, layout.item_block, layout.item_element,
                        *layout.header_fields, *layout.parent_fields, *layout.item_fields}):
        rest.setdefault(name[0], []).append(name[1:])
    names = "|".join(f"{first}(?:{'|'.join(others)})" for first, others in rest.items())
    other = rf"(</?+)(?!(?:{names})[\s/>])((?i:{names})[\s/>])"
    return f"regexp_replace({payload}, {sql.string(other)}, '$1_$2')"


def _marked_text(payload: str) -> str:
    """SQL: the payload with every ``<`` that is text, escaped or in a CDATA section, replaced by a stand-in.

    ``from_xml`` gives a field with child elements as markup, which couldn't be
    told from such text afterwards.
    """
    in_cdata = r"(<!\[CDATA\[|\G(?!^))((?:(?!\]\]>)[^<])*+)<"
    escaped = "&(?:lt|#0*60|#x0*3[cC]);"
    marked = (f"regexp_replace(regexp_replace({payload}, {sql.string(in_cdata)}, '$1$2{_TEXT_LESS}'), "
              f"{sql.string(escaped)}, '{_TEXT_LESS}')")
    return f"IF(contains({payload}, '&') OR contains({payload}, '<![CDATA['), {marked}, {payload})"


def _ends_with_root(payload: str) -> str:
    """SQL: nothing but white space, comments and processing instructions follows the root element.

    ``from_xml`` stops reading at the root's end. Mostly that is the first end
    tag with the root's name. Only if more than such things follow it, the
    root's tags are counted, as it may hold elements of its own name.
    """
    aside = r"(?:\s++|<!--.*?-->|<[?].*?[?]>)*"
    root = f"regexp_extract({payload}, {sql.string(r'(?s)^\uFEFF?' + aside + r'(?:<!DOCTYPE[^>]*>)?' + aside + r'<([^\s/>!?]++)')}, 1)"
    end = f"concat('</\\\\Q', {root}, '\\\\E\\\\s*>')"
    after = f"get(split({payload}, {end}, 2), 1)"
    after_empty = f"regexp_extract({payload}, {sql.string(r'(?s)<[^!?/][^>]*/>(.*)')}, 1)"
    bare = f"regexp_replace({payload}, '(?s)<!--.*?-->', '')"
    only_aside = sql.string(rf"(?s)^{aside}\z")
    tags = f"""regexp_extract_all({bare}, concat('</?\\\\Q', {root}, '\\\\E(?=[\\\\s/>])(?:[^>"]|"[^"]*")*+>'), 0)"""
    step = "CASE WHEN startswith(tag, '</') THEN -1 WHEN endswith(tag, '/>') THEN 0 ELSE 1 END"
    one_root = (f"aggregate({tags}, named_struct('open', 0, 'ends', 0), (s, tag) -> named_struct('open', s.open + {step}, "
                f"'ends', s.ends + IF(s.open + {step} = 0, 1, 0)), s -> s.open = 0 AND s.ends = 1)")
    ends_with_tag = f"{bare} RLIKE concat('(?s)', {end}, {sql.string(aside + chr(92) + 'z')})"
    return f"coalesce({after}, {after_empty}) RLIKE {only_aside} OR ({ends_with_tag} AND {one_root})"


def parse_messages(df: DataFrame, layout: FeedLayout = CREW_LAYOUT, col: str = "payload") -> DataFrame:
    """Add ``parsed`` (the nested record) and ``xml_ok`` beside the payload text.

    ``xml_ok`` is true when the payload is present and one well-formed document.
    The parse is emitted through a one-element generator so that later filters
    and projections reference its output instead of copying the ``from_xml`` call.
    """
    parsed = F.from_xml(F.expr(_exact_names(_marked_text(sql.ident(col)), layout)), payload_schema(layout), XML_OPTIONS)
    whole = F.expr(_ends_with_root(sql.ident(col)))
    out = df.select("*", F.inline(F.array(F.struct(parsed.alias("parsed"), whole.alias("_whole")))))
    # Only generator output is referenced, so no filter on xml_ok is pushed
    # below the parse (parsing NULL gives NULL).
    return out.withColumn("xml_ok", F.coalesce(
        F.col("parsed").isNotNull() & F.col(f"parsed.{CORRUPT}").isNull() & F.col("_whole"), F.lit(False))).drop("_whole")


def _joined_text(elements: str) -> str:
    """SQL: concatenated text of an array of elements, that of their child elements included; '' when there is none."""
    tag = """<(?:[^>"]|"[^"]*")*+>"""
    text = f"array_join({elements}, '')"
    return (f"coalesce(replace(IF(contains({text}, '<'), regexp_replace({text}, {sql.string(tag)}, ''), {text}), "
            f"'{_TEXT_LESS}', '<'), '')")


def _block_fields(layout_block: str, fields) -> list[str]:
    return [f"{_joined_text(f"flatten(array_compact({sql.path('parsed', layout_block, f)}))")} AS {sql.ident(f.lower())}" for f in fields]


def extract_header(df: DataFrame, layout: FeedLayout = CREW_LAYOUT) -> DataFrame:
    """Add the header fields (lower-case names) from ``parsed``.

    Each is the text of every such child of every header block, concatenated in
    document order, untrimmed; '' when absent.
    """
    return df.selectExpr("*", *_block_fields(layout.header_block, layout.header_fields))


def extract_flight(df: DataFrame, layout: FeedLayout = CREW_LAYOUT) -> DataFrame:
    """Add the parent-block (flight) fields from ``parsed``, as :func:`extract_header`."""
    return df.selectExpr("*", *_block_fields(layout.parent_block, layout.parent_fields))


def extract_crew(df: DataFrame, layout: FeedLayout = CREW_LAYOUT, out: str = "crew") -> DataFrame:
    """Add ``out``: every item entry of every item block in document order.

    Each element is ``struct(crew_pos, <27 lower-case fields>)`` where crew_pos
    is the 0-based position among all entries of the message; an absent field
    is ''. A message without entries gets an empty array.
    """
    entries = f"flatten(array_compact({sql.path('parsed', layout.item_block, layout.item_element)}))"
    fields = ", ".join(
        f"{_joined_text(f'e.{sql.ident(f)}')} AS {sql.ident(f.lower())}" for f in layout.item_fields
    )
    empty = f"CAST(array() AS {_crew_type(layout).simpleString()})"
    expr = f"coalesce(transform({entries}, (e, i) -> struct(i AS crew_pos, {fields})), {empty})"
    return df.withColumn(out, F.expr(expr))


def _crew_type(layout: FeedLayout) -> T.ArrayType:
    return T.ArrayType(
        T.StructType(
            [T.StructField("crew_pos", T.IntegerType(), False)]
            + [T.StructField(f.lower(), T.StringType(), False) for f in layout.item_fields]
        )
    )


def excluded_sql(entry: str, layout: FeedLayout = CREW_LAYOUT) -> str:
    """SQL: every exclusion test holds exactly on the raw text of ``entry``."""
    return sql.all_of([f"{entry}.{sql.ident(k.lower())} = {sql.string(v)}" for k, v in layout.exclude.items()])


def exclusion_hits_sql(entry: str, layout: FeedLayout = CREW_LAYOUT) -> str:
    """SQL: how many of the exclusion tests hold for ``entry``."""
    terms = [f"CASE WHEN {entry}.{sql.ident(k.lower())} = {sql.string(v)} THEN 1 ELSE 0 END"
             for k, v in layout.exclude.items()]
    return "(" + " + ".join(terms or ["0"]) + ")"


def filter_crew(df: DataFrame, layout: FeedLayout = CREW_LAYOUT, col: str = "crew",
                out: str = "kept") -> DataFrame:
    """Add ``out``: the entries of ``col`` that are not excluded (ride-alongs).

    Comparison is exact on the extracted text, before empty text becomes NULL,
    so an empty field fails its test and keeps the entry. Positions are kept.
    """
    return df.withColumn(out, F.expr(f"filter({sql.ident(col)}, e -> NOT {excluded_sql('e', layout)})"))


def flatten_crew(df: DataFrame, layout: FeedLayout = CREW_LAYOUT, col: str = "kept",
                 carry: tuple[str, ...] = ("message_id",)) -> DataFrame:
    """One row per entry of ``col``: carried columns, crew_pos, header, flight, stored item fields.

    Header and flight values repeat on each row; the stored flight_id and
    op_time are the flight's. A message without entries gives no rows.
    """
    parent = layout.header_columns + layout.parent_columns
    # The outer form plus a filter on its output: the plain form would make the
    # optimizer add a size check that recomputes the whole entry array.
    exploded = df.selectExpr(*[sql.ident(c) for c in (*carry, *parent)],
                             f"explode_outer({sql.ident(col)}) AS _e")
    return exploded.where("_e IS NOT NULL").selectExpr(
        *[sql.ident(c) for c in carry],
        "_e.crew_pos AS crew_pos",
        *[sql.ident(c) for c in parent],
        *[f"_e.{sql.ident(c)} AS {sql.ident(c)}" for c in layout.stored_item_columns],
    )


def blank_to_null(df: DataFrame, cols: list[str] | None = None,
                  layout: FeedLayout = CREW_LAYOUT) -> DataFrame:
    """Store '' as NULL in ``cols`` (default: the layout's text columns); idempotent."""
    cols = set(cols if cols is not None else layout.text_columns)
    return df.selectExpr(*[
        f"nullif({sql.ident(c)}, '') AS {sql.ident(c)}" if c in cols else sql.ident(c) for c in df.columns
    ])
