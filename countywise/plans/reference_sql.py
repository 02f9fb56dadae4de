"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<name>.sql`` file beside the plans states, over the input tables registered as
views under their own names, what the job of that name returns. The test suite runs
both and compares them; the jobs themselves never execute this SQL.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """Every reference query, keyed by job name."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
