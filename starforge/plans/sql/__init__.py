"""SQL statements of what the warehouse queries return, written for DuckDB.

Each ``<name>.sql`` file states what one query returns, over views named
after the landed tables (``oltp_orders``, ``landed_files`` ...).  The test
suite runs them on an embedded DuckDB and compares with the Spark jobs.
A file may inline another as a subquery with ``@include(other)``.
"""

from __future__ import annotations

import re
from pathlib import Path

_DIR = Path(__file__).parent
_INCLUDE = re.compile(r"@include\((\w+)\)")


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def load(name: str) -> str:
    """SQL text of ``name`` with its includes expanded."""
    text = (_DIR / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: "(" + load(m.group(1)) + ")", text)
