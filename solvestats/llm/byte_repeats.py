"""Removing repeated text found by grouping hashed windows.

Every byte covered by a string of ``width`` bytes that also starts earlier in
the corpus is removed, so the first copy of any repeated passage stays and
later ones go.  Matches never cross documents, and all strings are judged on
the stored texts, not on what is left of them.  ``repeats`` describes the
search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solvestats.llm import arrays, repeats
from solvestats.llm.names import unused_names

WIDTH = 100


def _bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return arrays.byte_tokens(data), offsets


def _windows(width: int) -> repeats.Windows:
    return repeats.Windows(_bytes, width, max(width // 2, 1), same_doc=True)


def _covered(data: np.ndarray, places, width: int) -> np.ndarray:
    if places is None:
        return np.zeros(len(data), bool)
    return repeats.covered_tokens(np.asarray(places, np.int64), width, len(data))


def _texts_and_places(batch: pa.RecordBatch):
    """Each text's bytes and places; the places are the last column."""
    data, offsets = arrays.text_bytes(batch["text"])
    for i, places in enumerate(batch.column(batch.num_columns - 1)):
        yield data[offsets[i]:offsets[i + 1]], places.values


def repeated_bytes(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """What a removal of repeated bytes leaves of each document.

    Returns one row per row of ``docs``: ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (unbroken removed stretches) and
    ``kept_sha256`` of the bytes left.  A null text is empty; a null doc_id
    comes before all others; rows equal in doc_id and text count as one
    document and are treated alike.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for data, places in _texts_and_places(batch):
                gone = _covered(data, places, width)
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                left = data[~gone] if spans else data
                rows.append((len(data), len(data) - len(left), spans, hashlib.sha256(left).hexdigest()))
            columns = zip(*rows) if rows else [[]] * 4
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    marked = repeats.with_places(repeats.keyed(texts), repeats.repeated_places(texts, _windows(width)), "left")
    return marked.select("doc_id", "text", "places").mapInArrow(
        digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeated_bytes(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; other columns stay.

    As ``repeated_bytes``, but a character goes only if all of its bytes are
    repeated, so the texts left are valid UTF-8.  Null texts stay null.
    """
    names = docs.columns
    at = names.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for (data, places), valid in zip(_texts_and_places(batch), batch["text"].is_valid()):
                gone = _covered(data, places, width)
                if gone.any():
                    first = np.flatnonzero((data & 0xC0) != 0x80)
                    size = np.diff(first, append=len(data))
                    gone = np.repeat(np.logical_and.reduceat(gone, first), size)
                texts.append(data[~gone].tobytes().decode() if valid.as_py() else None)
            columns = list(batch.select(names).columns)
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=names)

    doc, version, places = unused_names(docs, 3)
    marks = repeats.repeated_places(docs, _windows(width)).toDF(doc, version, places)
    source = docs.withColumns({doc: repeats.doc_key(), version: repeats.text_version()})
    marked = source.join(marks.hint("shuffle_hash"), [doc, version], "left")
    return marked.select(*names, F.col(places)).mapInArrow(cut, docs.schema)
