"""Removal of repeated bytes and words against plain scans of all windows."""

from __future__ import annotations

import hashlib

import pytest
from conftest import prose
from pyspark.sql import functions as F
from solvestats.llm import byte_repeats, repeats, window_repeats

NULL = -(2**63)


def _removed(tokens: dict, width: int, same_doc: bool) -> dict:
    """Covered tokens per document, from the first place of every window."""
    first: dict = {}
    for doc in sorted(tokens):
        for start in range(len(tokens[doc]) - width + 1):
            first.setdefault(bytes(tokens[doc][start:start + width]) if same_doc else tuple(tokens[doc][start:start + width]), (doc, start))
    out = {}
    for doc, own in tokens.items():
        gone = [False] * len(own)
        for start in range(len(own) - width + 1):
            key = bytes(own[start:start + width]) if same_doc else tuple(own[start:start + width])
            earlier = first[key] < (doc, start) if same_doc else first[key][0] < doc
            if earlier:
                gone[start:start + width] = [True] * width
        out[doc] = gone
    return out


def _by_id(texts) -> dict:
    return {NULL if i is None else i: t or "" for i, t in texts}


def test_repeated_bytes(docs, texts):
    tokens = {i: t.encode() for i, t in _by_id(texts).items()}
    gone = _removed(tokens, 100, True)
    rows = byte_repeats.repeated_bytes(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        key = NULL if row.doc_id is None else row.doc_id
        kept = bytes(b for b, g in zip(tokens[key], gone[key]) if not g)
        spans = sum(g and not (k and gone[key][k - 1]) for k, g in enumerate(gone[key]))
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(tokens[key]), sum(gone[key]), spans)
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_cut_texts_keep_columns_and_characters(docs, no_docs):
    cut = byte_repeats.without_repeated_bytes(docs)
    assert cut.columns == docs.columns and cut.count() == docs.count()
    left = {r.doc_id: r.text for r in cut.collect()}
    assert left[2] == "" and left[8] is None and left[14] == "z"
    assert set(left[7]) <= set("ü é") and byte_repeats.without_repeated_bytes(no_docs).count() == 0


def test_repeated_words(docs, texts, no_docs):
    tokens = {i: t.encode().split() for i, t in _by_id(texts).items()}
    gone = _removed(tokens, 50, False)
    rows = window_repeats.repeated_words(docs).collect()
    assert len(rows) == len(texts) and window_repeats.repeated_words(no_docs).count() == 0
    for row in rows:
        key = NULL if row.doc_id is None else row.doc_id
        kept = [w for w, g in zip(tokens[key], gone[key]) if not g]
        assert (row.n_words, row.n_removed) == (len(tokens[key]), sum(gone[key]))
        assert row.kept_sha256 == hashlib.sha256(b" ".join(kept)).hexdigest()


@pytest.mark.parametrize("same_doc", [True, False])
def test_a_line_that_all_documents_share_is_no_large_group(spark, same_doc):
    # A line shorter than a window, in documents that differ; every tenth has a
    # longer passage around it, and every twenty-fifth is a copy.
    line, lead = prose(100, 16)[:80], prose(101, 60)
    if not same_doc:
        line = prose(100, 30)
    texts = {}
    for doc in range(600):
        own = doc - 1 if doc % 25 == 1 else doc
        texts[doc] = " ".join([prose(1000 + own, 30), lead if own % 10 == 0 else "", line, prose(3000 + own, 30)])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)

    windows = byte_repeats._windows(100) if same_doc else window_repeats._windows(50)
    runs = repeats.keyed(docs).select("doc", "version", "text").mapInArrow(
        repeats._emit_runs(windows, None), repeats._RUN_SCHEMA)
    assert runs.groupBy("grp").count().agg(F.max("count")).first()[0] <= 6

    tokens = {i: t.encode() if same_doc else t.encode().split() for i, t in texts.items()}
    gone = _removed(tokens, 100 if same_doc else 50, same_doc)
    found = byte_repeats.repeated_bytes(docs) if same_doc else window_repeats.repeated_words(docs)
    removed = {r.doc_id: r.n_removed for r in found.collect()}
    assert removed == {i: sum(g) for i, g in gone.items()} and sum(removed.values()) > 0
