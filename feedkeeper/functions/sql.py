"""Building Spark SQL expression text.

Wide projections (dozens of columns, each a few functions deep) are written as
SQL expression text and handed to Spark in one call per projection
(``selectExpr`` / ``F.expr``). Building the same expressions from Column
objects costs one driver-to-JVM round trip per function application, which
for these layouts adds up to seconds of planning per query.
"""

from __future__ import annotations


def ident(name: str) -> str:
    """A back-quoted identifier (one name part)."""
    return "`" + name.replace("`", "``") + "`"


def path(*parts: str) -> str:
    """A dotted, quoted field path such as `parsed`.`SysInfo`."""
    return ".".join(ident(p) for p in parts)


def string(value: str) -> str:
    """A SQL string literal with backslashes and quotes escaped."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def any_of(tests: list[str]) -> str:
    return "(" + " OR ".join(tests) + ")" if tests else "false"


def all_of(tests: list[str]) -> str:
    return "(" + " AND ".join(tests) + ")" if tests else "true"
