"""Column names that do not clash with those a table already has."""

from __future__ import annotations

from itertools import count, islice

from pyspark.sql import DataFrame


def unused_names(df: DataFrame, n: int) -> list[str]:
    """``n`` names that no column of ``df`` bears, in any letter case."""
    taken = {c.lower() for c in df.columns}
    return list(islice((name for i in count() if (name := f"_c{i}") not in taken), n))
