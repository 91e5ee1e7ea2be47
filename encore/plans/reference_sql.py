"""Reference SQL of the queries, for checking the Spark plans against DuckDB.

Each ``<query>.sql`` file beside the plan modules states, in DuckDB SQL over
the raw tables (views named after them), what the query of that name
returns. Tests run both and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def query_sql(name: str) -> str:
    """The reference SQL of one query."""
    return (HERE / f"{name}.sql").read_text()


def all_queries() -> dict[str, str]:
    """Every query that has reference SQL, by name."""
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
