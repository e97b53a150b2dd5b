"""Every query with a SQL statement returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from solvestats.jobs import cells, pages, reports, snapshot, streams
from solvestats.oracles import oracle_queries

from helpers import data_dir, duck_connection, normalise, spark_rows

JOB_MODULES = (snapshot, cells, pages, streams, reports)
SQL = oracle_queries()


def job(name):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, name, dataset):
    folder = data_dir(dataset)
    got = normalise(spark_rows(job(name)(spark, folder)))
    con = duck_connection(folder)
    want = normalise(con.execute(SQL[name]).fetchall())
    assert len(got) == len(want), f"{name}: {len(got)} rows, SQL gives {len(want)}"
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, f"{name}: first differences {diff[:3]}"


def test_every_sql_has_a_job():
    for name in SQL:
        job(name)
