"""Collects the SQL statements kept beside the query code.

Each ``*.sql`` file next to a module states, in DuckDB SQL over the stored
tables (as views named after them), what one query returns.  The tests run
both and compare; the file name is the query name.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def oracle_queries() -> dict[str, str]:
    found = {}
    for path in sorted(_ROOT.rglob("*.sql")):
        found[path.stem] = path.read_text(encoding="utf-8")
    return found
