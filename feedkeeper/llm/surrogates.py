"""Replacing personal data by surrogates, in SQL functions only.

Each detected entity gets a surrogate of its own kind and format: digits stay
digits, letters keep their case, an address stays an address, a name keeps its
script and the gender of its title. Surrogates depend on a secret key and the
entity, so one entity has one surrogate in all documents, however it is
written: a number with other separators, an e-mail address in capitals, a
person with or without the first name. Two entities never share a surrogate,
and no surrogate is an entity that the documents hold.

An entity is cut into parts that are replaced by themselves, such as each word
of a name. Tables on shared storage hold keyed digests of parts, never an entity.
The key is part of SQL expressions, so Spark's plans and event logs show it:
guard them like the key, or hide it there with ``spark.sql.redaction.string.regex``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkeeper.functions import sql
from feedkeeper.sinks.store import written

_TITLE = r"(?:Mrs?|Ms|Miss|Herrn?|Frau|Monsieur|Madame|Mme|Señora?|Sra?|Signora?|г-н|г-жа|господин|госпожа)"
_WORD = r"\p{Lu}[\p{L}\p{M}'’-]+"
#: Any run of blanks, or up to 2 characters of white space with line ends.
_GAP = r"(?:[ \t]*+|\s{0,2})"
#: All before a secret's value: a word with a keyword among its parts, maybe quoted, and a sign. Each word is
#: read once, from its start, so a long chain of keywords takes no longer than other text.
_SECRET = (r"""(?<![A-Za-z0-9_-])(?>[A-Za-z0-9_-]*?(?<![A-Za-z])(?i:password|passwd|pwd|secret|token|api[_-]?key)(?![A-Za-z0-9]))"""
           rf"""[A-Za-z0-9_-]*+["']?{_GAP}[=:]{_GAP}["']?""")
_VALUE = r"""[^\s"',;]{6,}"""
#: What each kind of entity looks like; where two fit, the earlier kind is taken.
KINDS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "ip": r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?[0-9])",
    "phone": r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
             r"|\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){2,5}(?![0-9])",
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "card": r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])",
    "secret": _SECRET + _VALUE,
    "name": rf"(?<!\p{{L}}){_TITLE}\.? {_WORD}(?: {_WORD})?",
}
#: Any entity. What its first character can be is looked at first: most characters start none.
ANY = "|".join((f"(?:{KINDS['email']})", "(?=[0-9(+])(?:" + "|".join(KINDS[k] for k in ("ip", "phone", "ssn", "card")) + ")",
                f"(?=[A-Za-z0-9_-])(?:{KINDS['secret']})", f"(?=[MHFSг])(?:{KINDS['name']})"))
#: Found in every text that holds an entity, and much faster to look for.
HINT = r"""@[A-Za-z0-9]|[0-9](?:[0-9]|[ ().-]{1,2}[0-9]){3}|[=:]""" + _GAP + r"""["']?[^\s"',;]{6}|(?=[MHFSг])""" + _TITLE + r"\.? \p{Lu}"
_FEMALE = r"^(?:Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Signora|г-жа|госпожа)\b"
_LATIN = "ba den fi gar ho jel ka lin mo ner pa ros sa til vo wen".split()
_CYRILLIC = "ба ден фи гар хо жел ка лин мо нер па рос са тил во вен".split()


def replace_personal_data(documents: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """The same rows and columns, with every entity in ``text_col`` replaced by its surrogate.

    The same ``key`` and table give the same surrogates; without the key they
    can't be recomputed from an entity. Texts without entities, empty and NULL
    texts stay as they are. Equal texts stay equal.
    """
    text, pattern = sql.ident(text_col), sql.string(ANY)
    holds = f"{text} RLIKE {sql.string(HINT)} AND {text} RLIKE {pattern}"
    spotted = documents.where(holds)
    clean = documents.where(f"NOT coalesce({holds}, false)")
    found = spotted.select(F.expr(f"md5({text}) AS _text"), F.expr(f"posexplode(regexp_extract_all({text}, {pattern}, 0)) AS (pos, entity)"))
    mentions = written(found.select("_text", "pos", F.expr(_parts(key)).alias("parts")).distinct(), "mentions")
    by_text = _assembled(mentions, ["_text", "pos"], key).groupBy("_text").agg(
        F.expr("transform(array_sort(collect_list(struct(pos, surrogate))), x -> x.surrogate)").alias("_new"))
    rest = f"split(_row.{text}, {pattern}, -1)"
    new = f"array_join(zip_with({rest}, _new, (a, b) -> concat(a, coalesce(b, ''))), '')"
    columns = [f"{new} AS {text}" if c == text_col else f"_row.{sql.ident(c)}" for c in documents.columns]
    replaced = spotted.select(F.expr(f"md5({text}) AS _text"), F.struct("*").alias("_row")).join(
        by_text, "_text").selectExpr(*columns)
    return clean.unionByName(replaced)


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``(entity, surrogate)`` for distinct entities: no two alike, none equal to an entity."""
    return _assembled(entities.select("entity", F.expr(_parts(key)).alias("parts")), ["entity"], key)


def _assembled(mentions: DataFrame, ids: list[str], key: str) -> DataFrame:
    """``ids`` and ``surrogate`` of each mention, put together from its parts."""
    parts = mentions.select(*ids, F.posexplode("parts").alias("part", "_p")).select(*ids, "part", "_p.*")
    drawn = draw_parts(parts.select("unit", "kind", "shape").distinct(), key).select("unit", "drawn")
    digits_so_far = "length(regexp_replace(substr(form, 1, i + 1), '[^0]', ''))"
    piece = f"""before || CASE
        WHEN kind = 'digits' THEN array_join(transform(split(form, ''), (c, i) -> if(c = '0', substr(drawn, {digits_so_far}, 1), c)), '')
            || substr(drawn, length(shape) + 1)
        WHEN kind IN ('latin', 'cyrillic') THEN initcap(drawn || form)
        ELSE drawn END"""
    return parts.join(drawn, "unit").groupBy(*ids).agg(
        F.array_sort(F.collect_list(F.struct("part", F.expr(piece).alias("piece")))).alias("_pieces")).select(
        *ids, F.array_join("_pieces.piece", "").alias("surrogate"))


def draw_parts(units: DataFrame, key: str) -> DataFrame:
    """Add ``drawn`` to distinct parts: no two of a kind alike, none equal to a part that exists.

    Where two parts draw the same, or one draws what exists, all but the first
    draw again until no clash is left. Later turns draw longer values, so they
    don't run out.
    """
    faces = "CASE kind WHEN 'latin' THEN array(drawn || 'a', drawn || 'o') WHEN 'cyrillic' THEN array(drawn || 'ова', drawn || 'ов') END"
    turns = units.withColumn("turn", F.lit(0))
    while True:
        drawn = written(turns.withColumn("draw", F.expr("sha2(concat_ws('|', unit, turn), 256)")).select(
            "unit", "kind", "shape", "turn", F.expr(_DRAWN).alias("drawn")), "surrogates")
        first = drawn.groupBy("kind", "drawn").agg(F.min(F.struct("turn", "unit")).alias("first"), F.count("*").alias("n"))
        looks = drawn.select("kind", "drawn", F.explode(F.expr(f"coalesce(transform({faces}, x -> initcap(x)), array(drawn))")).alias("face"))
        real = looks.select("kind", "drawn", F.expr(_digest(key, "kind", "face")).alias("unit")).join(
            drawn.select("unit"), "unit", "left_semi").select("kind", "drawn").distinct().withColumn("real", F.lit(True))
        clashes = first.join(real, ["kind", "drawn"], "left").where("n > 1 OR real")
        if clashes.isEmpty():
            return drawn
        again = "real OR first.unit != unit"
        turns = drawn.join(clashes, ["kind", "drawn"], "left").select(
            "unit", "kind", "shape", F.expr(f"turn + if(coalesce({again}, false), 1, 0)").alias("turn"))


def _digest(key: str, kind: str, value: str) -> str:
    return f"sha2(concat_ws('|', {sql.string(key)}, {kind}, {value}), 256)"


def _parts(key: str) -> str:
    """SQL for the parts of an ``entity``.

    Each has the text ``before`` it that stays, the ``form`` to write it in, and
    a digest of its ``kind`` and value (``unit``). Its ``shape`` tells where the
    value has digits (0), small (a) and capital letters (A).
    """
    def masked(text: str) -> str:
        return (f"regexp_replace(regexp_replace(regexp_replace({text}, '[^\\\\x00-\\\\x7F]|[a-z]', 'a'), '[A-Z]', 'A'), '[0-9]', '0')")

    def part(before: str, form: str, kind: str, value: str, shape: str) -> str:
        return (f"named_struct('before', {before}, 'form', {form}, 'kind', {kind}, 'unit', {_digest(key, kind, value)}, 'shape', {shape})")

    def after(start: str, kind: str) -> str:
        """One part: what follows the pattern ``start``."""
        before = f"regexp_extract(entity, {sql.string(start)}, 0)"
        rest = f"substr(entity, length({before}) + 1)"
        if kind == "secret":
            return f"array({part(before, sql.string(''), sql.string(kind), rest, masked(rest))})"
        digits = f"regexp_replace({rest}, '[^0-9]', '')"
        return f"array({part(before, masked(rest), sql.string(kind), digits, masked(digits))})"

    def fits(kind: str) -> str:
        return f"entity RLIKE {sql.string(f'^(?:{KINDS[kind]})$')}"

    domain = f"substr({_digest(key, sql.string('domain'), "lower(substring_index(entity, '@', -1))")}, 1, 16)"
    email = part("''", "''", "'email'", "lower(entity)", f"{masked("lower(substring_index(entity, '@', 1))")} || '@' || {domain} || '.example'")
    # A name's possessive ending is no part of it.
    owner = sql.string("['’]s?$")
    female = f"entity RLIKE {sql.string(_FEMALE)}"
    cyrillic = "w RLIKE '[\\u0400-\\u04FF]'"
    ending = f"if({cyrillic}, if({female}, 'ова', 'ов'), if({female}, 'a', 'o')) || regexp_extract(w, {owner}, 0)"
    word = part("if(i = 0, substring_index(entity, ' ', 1), '') || ' '", ending, f"if({cyrillic}, 'cyrillic', 'latin')",
                f"regexp_replace(w, {owner}, '')", "''")
    return f"""CASE
        WHEN {fits('email')} THEN array({email})
        WHEN {fits('ip')} THEN array({part("''", "''", "'ip'", "entity", "''")})
        WHEN {fits('phone')} THEN {after(r'^(?:[+][0-9]{1,3}(?=[ (.-]))?', 'digits')}
        WHEN {fits('secret')} THEN {after(f'^{_SECRET}(?={_VALUE})', 'secret')}
        WHEN {fits('name')} THEN transform(slice(split(entity, ' '), 2, 2), (w, i) -> {word})
        ELSE {after('^[0-9]', 'digits')} END"""


def _number(place: str) -> str:
    return f"cast(conv(substr(draw, 1 + cast({place} AS int) % 60, 4), 16, 10) AS int)"


def _redrawn(shape: str) -> str:
    """SQL for a value of this shape: a digit or letter is drawn for each place, signs stay."""
    return (f"array_join(transform(split({shape}, ''), (c, i) -> CASE c WHEN '0' THEN cast({_number('i * 3')} % 10 AS string) "
            f"WHEN 'a' THEN chr(97 + {_number('i * 3')} % 26) WHEN 'A' THEN chr(65 + {_number('i * 3')} % 26) ELSE c END), '')")


def _syllables(names: list[str]) -> str:
    """SQL for a name without its ending; later turns give longer ones."""
    pool = "array(" + ", ".join(map(sql.string, names)) + ")"
    return f"array_join(transform(sequence(0, 2 + turn), k -> element_at({pool}, 1 + {_number('k * 5')} % {len(names)})), '')"


#: SQL for what a part of some ``kind`` and ``shape`` draws in a ``turn``, from the hex digits in ``draw``.
_DRAWN = f"""CASE kind
    WHEN 'email' THEN {_redrawn("substring_index(shape, '@', 1)")} || substr(draw, 1, turn) || '@' || substring_index(shape, '@', -1)
    WHEN 'ip' THEN concat_ws('.', if(turn < 3, 240 + {_number('0')} % 15, 1 + {_number('0')} % 254), {_number('8')} % 256,
        {_number('16')} % 256, {_number('24')} % 256)
    WHEN 'digits' THEN {_redrawn("shape || repeat('0', greatest(turn - 2, 0))")}
    WHEN 'latin' THEN {_syllables(_LATIN)}
    WHEN 'cyrillic' THEN {_syllables(_CYRILLIC)}
    ELSE if(shape RLIKE '[0aA]', {_redrawn('shape')} || substr(draw, 1, greatest(turn - 2, 0)), substr(draw, 1, 8 + turn)) END"""
