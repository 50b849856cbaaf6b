"""DuckDB statements that state what some jobs return, used to test them.

Each ``sql/<job>.sql`` file computes the same result as the job of that name, reading the
stored tables as views named after them (``daily_catalog``, ``payloads``, ...). They are
an independent second implementation, not used by the jobs themselves.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    """Jobs that have a reference statement."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))


def statement(name: str) -> str:
    """The reference statement for one job."""
    return (_SQL_DIR / f"{name}.sql").read_text()
