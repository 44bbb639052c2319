"""Reference SQL (DuckDB dialect) stating what some queries return.

Each file is one self-contained query over the raw tables registered as
views under their own names (``raw_contacts``, ``raw_owners`` ...).  The
tests run them in DuckDB and compare the rows with the Spark results.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def load(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))
