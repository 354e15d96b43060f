"""Equivalent SQL for jobs whose result plain SQL can state directly.

Each statement reads the landed tables registered as views under their own
names and returns the same columns as the job; tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
