"""SimHash groups and hard negatives against full comparisons.

Vectors and their labels are made up for these tests.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from solvestats.llm import hard_negatives, simhash_index

NULL = -(2**63)


def _fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or [b" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _smallest_reachable(prints: dict) -> dict:
    component = dict(zip(prints, prints))
    for _ in prints:
        for a in prints:
            component[a] = min(component[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
    return component


def test_fingerprints_and_their_groups(docs, texts, no_docs):
    got = simhash_index.near_duplicate_prints(docs).collect()
    prints = {NULL if i is None else i: _fingerprint(t) for i, t in texts}
    component = _smallest_reachable(prints)
    want = sorted((NULL if i is None else i, f"{_fingerprint(t):016x}", component[NULL if i is None else i]) for i, t in texts)
    assert sorted((NULL if r.doc_id is None else r.doc_id, r.fingerprint, NULL if r.component_id is None else r.component_id) for r in got) == want
    assert simhash_index.near_duplicate_prints(no_docs).count() == 0


@pytest.mark.parametrize("longest", [1 << 14, 8])
def test_links_connect_all_near_fingerprints(spark, monkeypatch, longest):
    """Also where nearly all fingerprints share bytes, so that lists are split."""
    monkeypatch.setattr(simhash_index, "LONG_LIST", longest)
    rng = np.random.default_rng(1)
    near = [sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 9), replace=False)) for _ in range(150)]
    prints = dict(enumerate(dict.fromkeys([*near, *(int(x) for x in rng.integers(0, 2**64, 100, dtype=np.uint64))])))
    rows = [(i, p - (p >> 63 << 64)) for i, p in prints.items()]
    links = simhash_index._similar(spark.createDataFrame(rows, "doc long, print long")).collect()
    assert all((prints[a] ^ prints[b]).bit_count() <= 4 for a, b in links)
    groups = {i: i for i in prints}
    for _ in prints:
        for a, b in links:
            groups[a] = groups[b] = min(groups[a], groups[b])
    assert groups == _smallest_reachable(prints)


def _vectors() -> list[tuple]:
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((4, 10))
    rows = [(i, int(c := rng.integers(0, 4)), (centres[c] + 0.4 * rng.standard_normal(10)).astype(np.float32).tolist()) for i in range(300)]
    rows += [(300 + i, 1, rows[7][2]) for i in range(20)]
    odd = [None, [], [None] * 10, [math.nan] * 10, [math.inf] * 10, [1.0] * 9, [0.0] * 10]
    return rows + [(400 + 10 * i, 1, v) for i, v in enumerate(odd)] + [(500, None, rows[0][2]), (None, 1, rows[0][2]), rows[3]]


def test_hard_negatives(spark):
    rows = _vectors()
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<float>, score string").repartition(4)
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    good = {i: (label, np.floor(256 * np.array(v, float)).astype(int)) for i, label, v in rows
            if i is not None and label is not None and v and len(v) == 10 and all(x is not None and math.isfinite(x) for x in v)}
    want = []
    for anchor in (i for i in good if i % 10 == 0):
        label, vector = good[anchor]
        ranked = sorted((-int(v @ vector), i) for i, (_, v) in good.items())
        for positive, like in [r for r in ranked if good[r[1]][0] == label and r[1] != anchor][:5]:
            unlike = [(-s, i) for s, i in ranked if good[i][0] != label and -50 * positive <= -100 * s <= -95 * positive][:3]
            want += [(anchor, like, rank, i, -positive, s) for rank, (s, i) in enumerate(unlike, 1)]
    assert want and sorted(map(tuple, got)) == sorted(want)
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_intervals_hold_the_score_and_rule_rows_out():
    rows = np.array([v for i, _, v in _vectors()[:300]]) * 256
    codes = hard_negatives.Codes.fit(rows)
    ruled_out = 0
    for anchor in rows[:20]:
        low, high = hard_negatives.intervals(codes, codes.encode(rows), anchor)
        scores = rows @ anchor
        assert (low <= scores).all() and (scores <= high).all()
        ruled_out += (high < np.sort(low)[-5]).sum()
    assert ruled_out > 1000
