"""Pagination search against a plain breadth-first search over regex-read
links, and streamed results against the batch jobs, on stored data."""

from __future__ import annotations

import html as h
import re
from collections import deque
from pathlib import Path

import duckdb
import pytest

from solvestats.jobs import cells, pages, snapshot, streams
from solvestats.operators import listings
from solvestats.session import storage_root

from helpers import data_dir, normalise, spark_rows

BASE = "https://www.exerciseur.example/users"


def _canonical(c, p):
    return f"{BASE}?country={c}&page={p}&title=0"


def _links(country, page):
    found = set()
    for block in re.findall(r'<ul class="pagination">(.*?)</ul>', page, re.S):
        for href in re.findall(r'<a [^>]*href="([^"]*)"', block):
            query = h.unescape(href).split("?", 1)[1] if "?" in href else ""
            params = {}
            for kv in query.split("#")[0].split("&"):
                if "=" in kv:
                    k, v = kv.split("=", 1)
                    params.setdefault(k, v)
            if params.get("country") == str(country) and params.get("page", "").isdigit():
                found.add(int(params["page"]))
    return found


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_pagination_matches_plain_bfs(spark, dataset):
    folder = data_dir(dataset)
    current = dict(duckdb.sql(
        f"SELECT url, html FROM read_parquet('{folder}/site_pages.parquet') "
        "WHERE status = 200 AND html IS NOT NULL "
        "QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) = 1").fetchall())
    nodes = {}
    for url, page in current.items():
        m = re.fullmatch(re.escape(BASE) + r"\?country=([0-9]+)&page=([0-9]+)&title=0", url)
        if m and url == _canonical(int(m.group(1)), int(m.group(2))):
            nodes[(int(m.group(1)), int(m.group(2)))] = page
    want = set()
    for (country, page) in nodes:
        if page != 1:
            continue
        depth, queue = {1: 0}, deque([1])
        while queue:
            at = queue.popleft()
            for nxt in _links(country, nodes[(country, at)]):
                if (country, nxt) in nodes and nxt not in depth:
                    depth[nxt] = depth[at] + 1
                    queue.append(nxt)
        want |= {(country, p, d) for p, d in depth.items()}
    got = {tuple(r) for r in pages.follow_pagination(spark, folder).collect()}
    assert got == want


def test_pagination_of_a_long_listing_takes_few_rounds(spark):
    # Made up for the test: 300 pages that link to the next and the one before.
    count = 300
    href = "/users?country=7&page={}&title=0"
    rows = [(7, p, [href.format(q) for q in (p - 1, p + 1)]) for p in range(1, count + 1)]
    parsed = spark.createDataFrame(rows, "country_id long, page int, pagination_hrefs array<string>")
    searches = Path(storage_root(spark).removeprefix("file:"), "pagination_search")
    before = len([*searches.rglob("_SUCCESS")])
    got = {tuple(r) for r in listings.follow_pagination(None, parsed=parsed, pages_per_block=100).collect()}
    assert got == {(7, p, p - 1) for p in range(1, count + 1)}
    assert len([*searches.rglob("_SUCCESS")]) - before <= 6


@pytest.mark.parametrize("stream_job, batch_job", [
    (streams.stream_site_pages, pages.ingest_site_pages),
    (streams.stream_clean_activity, cells.clean_activity),
    (streams.stream_activity_per_year, snapshot.activity_per_year),
    (streams.stream_top_n_by_year, snapshot.top_n_by_year),
])
def test_stream_equals_batch(spark, stream_job, batch_job):
    folder = data_dir("sf0.001")
    assert normalise(spark_rows(stream_job(spark, folder))) == normalise(
        spark_rows(batch_job(spark, folder)))
