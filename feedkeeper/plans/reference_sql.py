"""Reference SQL for the queries whose answer plain SQL can state.

Each ``<query>.sql`` file beside the jobs computes, over the tables as views
named ``crew_feed``, ``crew_roster`` and ``column_limits``, what the job of
the same name returns. The tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    return (HERE / f"{name}.sql").read_text(encoding="utf-8")


def reference_names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))
