"""DuckDB SQL that states the expected result of a report, one ``sql/<report>.sql`` file per report.

Each file reads the tables as views named after them.  The tests run every file next to its Spark
report and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Report name to DuckDB SQL."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
