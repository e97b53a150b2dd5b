"""Removing word passages that other documents already hold, behind a
count-min sketch.

A window is ``width`` consecutive words of one document.  Every word covered
by a window that also starts in a document with a smaller doc_id is removed.

Most windows occur once.  A first pass over the texts counts their anchors
(see ``repeats``) in one count-min sketch per partition, and the sketches are
merged by addition.  A sketch can only overestimate, so an anchor whose
estimate is one occurs once, and its windows need no further work.  A second
pass groups exactly what is left; no repeated window is lost.

The merged sketch is sent to every task as one bit per cell ("two or more"),
``ROWS * CELLS / 8`` bytes whatever the corpus holds.  On corpora of far more
than ``CELLS`` anchors it lets more single windows through to the exact pass,
which costs time and changes no result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solvestats.llm import arrays, repeats

WIDTH = 50
ROWS, CELLS = 2, 1 << 24
# Cells that are merged and sent together.
_CHUNK = 1 << 16


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, bounds = arrays.word_spans(data, offsets)
    return arrays.word_tokens(data, starts, ends), bounds


def _windows(width: int) -> repeats.Windows:
    return repeats.Windows(_words, width, max(2 * width // 5, 1), same_doc=False)


def _cells(anchor: np.ndarray, row: int) -> np.ndarray:
    return (anchor >> np.uint64(24 * row) & np.uint64(CELLS - 1)).astype(np.int64)


def repeated_cells(docs: DataFrame, windows: repeats.Windows) -> np.ndarray:
    """For each sketch row and cell, whether it counted two or more anchors.

    Counts stop at two, which is all that matters here.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = np.zeros((ROWS, CELLS), np.uint8)
        for batch in batches:
            for _, data, offsets in arrays.blocks(batch["text"]):
                anchor = repeats.anchors(windows, data, offsets)[0]
                for row in range(ROWS):
                    cell, n = np.unique(_cells(anchor, row), return_counts=True)
                    sketch[row, cell] = np.minimum(sketch[row, cell] + np.minimum(n, 2), 2)
        chunks = sketch.reshape(-1, _CHUNK)
        for i in np.flatnonzero(chunks.any(axis=1)):
            yield pa.RecordBatch.from_pydict({"chunk": pa.array([i], pa.int64()),
                                              "counts": pa.array([chunks[i].tobytes()], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def merged(chunk: int, total: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"chunk": pa.array([chunk], pa.int64()),
                                               "counts": pa.array([np.packbits(total > 1).tobytes()], pa.binary())})
        chunk, total = None, None
        for batch in batches:
            for own, counts in zip(batch["chunk"].to_pylist(), batch["counts"]):
                part = np.frombuffer(counts.as_buffer(), np.uint8)
                if own != chunk:
                    if chunk is not None:
                        yield merged(chunk, total)
                    chunk, total = own, part
                else:
                    total = np.minimum(total + part, 2)
        if chunk is not None:
            yield merged(chunk, total)

    schema = "chunk long, counts binary"
    parts = docs.select("text").mapInArrow(count, schema)
    whole = parts.repartition("chunk").sortWithinPartitions("chunk").mapInArrow(add, schema)
    bits = np.zeros((ROWS * CELLS // _CHUNK, _CHUNK // 8), np.uint8)
    for chunk, counts in whole.toLocalIterator():
        bits[chunk] = np.frombuffer(counts, np.uint8)
    return bits.reshape(ROWS, -1)


def _maybe_repeated(bits: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    def keep(anchor: np.ndarray) -> np.ndarray:
        likely = np.ones(len(anchor), bool)
        for row in range(ROWS):
            cell = _cells(anchor, row)
            likely &= (bits[row, cell >> 3] >> (7 - (cell & 7)) & 1).astype(bool)
        return likely
    return keep


def repeated_words(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """What a removal of passages held by earlier documents leaves of each one.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept_sha256`` of the words left, joined by one space.
    A null text has no words; a null doc_id comes before all others; rows
    that share a doc_id never count as earlier than each other.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = arrays.text_bytes(batch["text"])
            rows = []
            for i, places in enumerate(batch["places"]):
                # Splits at the same six white-space bytes as the windows.
                words = data[offsets[i]:offsets[i + 1]].tobytes().split()
                left = words
                if places.is_valid:
                    gone = repeats.covered_tokens(places.values.to_numpy(), width, len(words))
                    left = list(compress(words, ~gone))
                rows.append((len(words), len(words) - len(left), hashlib.sha256(b" ".join(left)).hexdigest()))
            columns = zip(*rows) if rows else [[]] * 3
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, k) for c, k in zip(columns, [pa.int64(), pa.int64(), pa.string()]))],
                names=["doc_id", "n_words", "n_removed", "kept_sha256"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    windows = _windows(width)
    places = repeats.repeated_places(texts, windows, _maybe_repeated(repeated_cells(texts, windows)))
    return repeats.with_places(repeats.keyed(texts), places, "left").select("doc_id", "text", "places").mapInArrow(
        digest, "doc_id long, n_words long, n_removed long, kept_sha256 string")
