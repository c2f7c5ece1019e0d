"""Expected-result SQL of the jobs, for checking them against another engine.

Each ``NAME.sql`` states in plain SQL (DuckDB dialect, over views named
after the tables) what the job of the same name returns.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
