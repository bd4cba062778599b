"""Jobs over folders of tables, and reference SQL that states some of their results."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Reference SQL per job name, written for DuckDB over views named after the tables."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
