"""Windows of tokens that occur more than once in a corpus, found exactly.

The windows (``width`` tokens each) are grouped by hashes, and looked at more
closely only where groups hold more than one member.  Moving every window would
move each token many times over, so one hash stands for many windows at once:

1. every window has an *anchor*, the short token sequence inside it with the
   smallest hash.  Equal windows have equal anchors at the same place, and
   neighbouring windows mostly share one, so windows are handled as *runs* of
   neighbours with one anchor (one run for some 25 bytes of text).  Runs are
   grouped by anchor; an anchor seen once ends the search for its windows.
2. within an anchor's group, runs are grouped by a hash of all the tokens they cover.
   A run that equals an earlier run repeats it window by window.
3. where different runs share an anchor (the rims of repeated passages), the
   windows of the first copy of each run are compared one by one.

A stretch that many documents share is reduced to its first copy inside each
batch before anything is shuffled.  A short line that many documents share is
the anchor of as many different runs.  A batch that holds several of them knows
that their windows must be compared, so it leaves only two under the anchor, as
a sign for other batches, and spreads the rest by a hash of anchor and run.  So
no group gets more than a few rows from each batch.  Hashes are 64 bits each
and two must agree.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solvestats.llm import arrays
from solvestats.llm.steps import written

# Stands for a null doc_id, so that such rows take part like any other.
NULL_ID = -(2**63)

# What a batch already knows of a run: an earlier equal one exists, or
# different runs share its anchor.
_SEEN, _MIXED = 1, 2

_RUN_SCHEMA = "grp long, run long, doc long, place long, known byte"
_RUN_ARROW = pa.schema([("grp", pa.int64()), ("run", pa.int64()), ("doc", pa.int64()),
                        ("place", pa.int64()), ("known", pa.int8())])


@dataclass(frozen=True)
class Windows:
    """What a window is.

    ``tokens`` turns text bytes and offsets into token hashes and token
    offsets.  ``width`` is the tokens of a window and ``anchor`` those of an
    anchor (``width - anchor`` below 255).  With ``same_doc`` a window also
    repeats an earlier one of its own document.
    """

    tokens: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    width: int
    anchor: int
    same_doc: bool


def doc_key() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID))


def text_version() -> Column:
    """24 bits of the text, telling apart texts stored under one doc_id."""
    return F.crc32(F.coalesce(F.col("text"), F.lit(""))).bitwiseAND(0xFFFFFF)


def _place(start: np.ndarray, count: np.ndarray, version: np.ndarray) -> np.ndarray:
    return (start.astype(np.int64) << 32) | (count.astype(np.int64) << 24) | version


def _first_copies(doc: np.ndarray, place: np.ndarray, key: np.ndarray, same_doc: bool) -> np.ndarray:
    """True where an earlier row (rows come in order) has the same key."""
    order = np.argsort(key, kind="stable")
    ranked = key[order]
    new = np.ones(len(key), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))]
    later = doc[order] > doc[first]
    if same_doc:
        later |= (doc[order] == doc[first]) & (place[order] >> 32 > place[first] >> 32)
    seen = np.empty(len(key), bool)
    seen[order] = later
    return seen


def _between(group: np.ndarray, run: np.ndarray) -> np.ndarray:
    """True for rows whose run is neither the smallest nor the largest of their group."""
    order = np.lexsort((run, group))
    group, ranked = group[order], run[order]
    new = np.ones(len(order), bool)
    new[1:] = group[1:] != group[:-1]
    first = np.flatnonzero(new)
    size = np.diff(first, append=len(order))
    between = np.empty(len(order), bool)
    between[order] = (ranked != np.repeat(ranked[first], size)) & (ranked != np.repeat(ranked[first + size - 1], size))
    return between


def _rows(parts: list[list[np.ndarray]], same_doc: bool, mixed_groups: bool) -> pa.RecordBatch:
    group, run, doc, place = (np.concatenate(x) for x in zip(*parts))
    seen = _first_copies(doc, place, run, same_doc)
    known = np.where(seen, _SEEN, 0).astype(np.int8)
    # Rows that are settled already are spread evenly.
    group = np.where(seen, arrays.mix(doc.astype(np.uint64) ^ place.astype(np.uint64)), group)
    if mixed_groups:
        fresh = np.flatnonzero(~seen)
        fresh = fresh[_between(group[fresh], run[fresh])]
        known[fresh] = _MIXED
        group[fresh] = arrays.mix(group[fresh] + arrays.mix(run[fresh]))
    return pa.RecordBatch.from_arrays(
        [pa.array(group.view(np.int64)), pa.array(run.view(np.int64)), pa.array(doc), pa.array(place), pa.array(known)],
        schema=_RUN_ARROW)


def _in_doc_order(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    doc = batch["doc"].to_numpy(zero_copy_only=False)
    order = np.argsort(doc, kind="stable")
    if (np.diff(order) != 1).any():
        batch, doc = batch.take(pa.array(order)), doc[order]
    return batch, doc, batch["version"].to_numpy(zero_copy_only=False)


def anchors(windows: Windows, data: np.ndarray, offsets: np.ndarray):
    """Runs of windows with one anchor: anchor hash, run hash, start, count,
    and the token offsets of the texts."""
    tokens, bounds = windows.tokens(data, offsets)
    lengths = np.diff(bounds)
    if not (lengths >= windows.width).any():
        none = np.empty(0, np.int64)
        return none.view(np.uint64), none.view(np.uint64), none, none, bounds
    rolling = arrays.Rolling(tokens)
    short = rolling.every(windows.anchor)
    low = np.uint64(0xFFFFFFFF)
    best = arrays.sliding_minimum((short & ~low) | np.arange(len(short), dtype=np.uint64),
                                  windows.width - windows.anchor + 1)
    fits = np.arange(len(best)) + windows.width <= np.repeat(bounds[1:], lengths)[:len(best)]
    turn = np.ones(len(best), bool)
    turn[1:] = (best[1:] != best[:-1]) | (fits[1:] != fits[:-1])
    turn[bounds[:-1][bounds[:-1] < len(best)]] = True
    start = np.flatnonzero(turn)
    count = np.diff(start, append=len(best))
    start, count = start[fits[start]], count[fits[start]]
    at = (best[start] & low).astype(np.int64)
    return short[at], rolling.at(start, count - 1 + windows.width), start, count, bounds


def _emit_runs(windows: Windows, keep: Callable[[np.ndarray], np.ndarray] | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch, doc, version = _in_doc_order(batch)
            parts = []
            for row, data, offsets in arrays.blocks(batch["text"]):
                anchor, whole, start, count, bounds = anchors(windows, data, offsets)
                if keep is not None and len(anchor):
                    likely = keep(anchor)
                    anchor, whole, start, count = (x[likely] for x in (anchor, whole, start, count))
                if len(anchor):
                    text = np.searchsorted(bounds, start, side="right") - 1
                    parts.append([anchor, whole, doc[row + text],
                                  _place(start - bounds[text], count, version[row + text])])
            if parts:
                yield _rows(parts, windows.same_doc, mixed_groups=True)
    return run


def _emit_windows(windows: Windows):
    """The windows of the listed runs, one row each, under two hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch, doc, version = _in_doc_order(batch)
            places = batch["places"]
            listed = places.flatten().to_numpy(zero_copy_only=False)
            ends = np.cumsum([0, *(len(x) for x in places)])
            parts = []
            for row, data, offsets in arrays.blocks(batch["text"]):
                tokens, bounds = windows.tokens(data, offsets)
                own = listed[ends[row]:ends[row + len(offsets) - 1]]
                text = np.repeat(np.arange(len(offsets) - 1), np.diff(ends[row:row + len(offsets)]))
                count = own >> 24 & 0xFF
                text = np.repeat(text, count)
                step = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
                start = np.repeat(own >> 32, count) + step
                half = windows.width // 2
                rolling = arrays.Rolling(tokens)
                at = start + bounds[text]
                parts.append([arrays.mix(rolling.at(at, half) + np.uint64(1)) ^ rolling.at(at + half, windows.width - half),
                              rolling.at(at, windows.width), doc[row + text],
                              _place(start, np.ones(len(start), np.int64), version[row + text])])
            if parts:
                yield _rows(parts, windows.same_doc, mixed_groups=False)
    return run


def _ranked(rows: DataFrame, windows: Windows) -> DataFrame:
    """Adds ``covered``: an earlier equal run exists; and ``split``: the group
    holds different runs."""
    order = ["doc"] + ([F.shiftright("place", 32)] if windows.same_doc else [])
    whole = Window.partitionBy("grp")
    return (
        rows.withColumn("lowest", F.min("run").over(whole))
        .withColumn("highest", F.max("run").over(whole))
        .withColumn("rank", F.rank().over(Window.partitionBy("grp", "run").orderBy(*order)))
        .select("doc", "place", ((F.col("known") == _SEEN) | (F.col("rank") > 1)).alias("covered"),
                ((F.col("known") == _MIXED) | (F.col("lowest") != F.col("highest"))).alias("split"))
    )


def _per_document(marks: DataFrame) -> DataFrame:
    return marks.groupBy("doc", F.col("place").bitwiseAND(0xFFFFFF).alias("version")).agg(
        F.collect_list("place").alias("places"))


def with_places(docs: DataFrame, marks: DataFrame, how: str) -> DataFrame:
    """Documents beside the list of their marked places."""
    return docs.join(marks.hint("shuffle_hash"), ["doc", "version"], how)


def keyed(docs: DataFrame) -> DataFrame:
    """Documents with the two columns that places refer to."""
    return docs.withColumns({"doc": doc_key(), "version": text_version()})


def repeated_places(docs: DataFrame, windows: Windows,
                    keep: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """Per document, the ``places`` of windows that also start earlier.

    ``docs`` has ``doc_id`` and ``text``; earlier means a smaller doc_id or,
    with ``same_doc``, an earlier start in the same document.  A place packs
    the first window's start (in tokens), the number of neighbouring windows
    and the text's version.  ``keep`` may drop anchors known to occur once.
    """
    texts = keyed(docs.select("doc_id", "text")).select("doc", "version", "text")
    runs = texts.mapInArrow(_emit_runs(windows, keep), _RUN_SCHEMA)
    marks = written(_ranked(runs, windows).filter("covered OR split"), "repeat_runs")
    rims = with_places(texts, _per_document(marks.filter("NOT covered")), "inner")
    single = rims.select("doc", "version", "text", "places").mapInArrow(_emit_windows(windows), _RUN_SCHEMA)
    repeated = written(_ranked(single, windows).filter("covered").select("doc", "place"), "repeat_windows")
    return _per_document(marks.filter("covered").select("doc", "place").unionByName(repeated))


def covered_tokens(places: np.ndarray, width: int, n_tokens: int) -> np.ndarray:
    """True for each token of a text inside one of the windows at ``places``."""
    start, count = places >> 32, places >> 24 & 0xFF
    change = np.zeros(n_tokens + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + count - 1 + width, -1)
    return np.cumsum(change[:-1]) > 0
