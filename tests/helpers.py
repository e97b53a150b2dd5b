"""The stored test tables, and rows as sorted, normalised tuples to compare.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1 data
sets (and the small ``odd`` set with nulls and repeats); it has no default.
"""

from __future__ import annotations

import datetime as dt
import math
import os

from solvestats import schemas


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=_key)


def duck_connection(data_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in schemas.TABLE_SCHEMAS:
        path = f"{data_dir}/{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
