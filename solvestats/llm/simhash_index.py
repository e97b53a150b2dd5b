"""Near-duplicate documents by SimHash fingerprints and an index of their bytes.

Fingerprints of 64 bits that differ in few bits have most of their eight bytes
in common: four bits spoil four bytes at most, so four are shared.  An index
leads from positions and bytes to the fingerprints that hold them.  Members of
one list are compared by how many bytes they share at equal positions, and only
pairs with enough of them are verified bit by bit.

Lists are kept short.  Of eight positions dealt into three groups, four shared
ones put two into the same group, so a list may ask for two bytes at once.  The
members of a list that is still too long are dealt again by two more bytes, and
what is too long even then (fingerprints that are all alike) is compared block
by block, every two blocks in one task.

Equal fingerprints are merged beforehand.  A task does not return all pairs
that it finds, but as many as are needed to connect the fingerprints it links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solvestats.llm import arrays
from solvestats.llm.components import connected_components
from solvestats.llm.repeats import NULL_ID, doc_key
from solvestats.llm.steps import written

SEED = 42
# Shingles whose bits are counted at a time.
COUNTED = 1 << 16
# Fingerprints that one task compares with each other.
LONG_LIST = 1 << 14
MOST_BITS, LEAST_BYTES = 4, 4
_GROUPS = ((0, 1, 2), (3, 4, 5), (6, 7))
_LOW_BITS = np.uint64(0x0101010101010101)


def _single_spaced(data: np.ndarray, offsets: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Texts in lower case with one space between words, start and end of each
    word, and the offsets of each text's words."""
    starts, ends, bounds = arrays.word_spans(data, offsets)
    lengths = ends - starts
    moved = np.cumsum(lengths + 1) - lengths - 1
    word = np.repeat(np.arange(len(starts)), lengths)
    out = np.full(int((lengths + 1).sum()), 32, np.uint8)
    inside = np.arange(len(word)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[moved[word] + inside] = data[starts[word] + inside]
    return out.tobytes().lower(), moved, moved + lengths, bounds


def _fingerprints(data: np.ndarray, offsets: np.ndarray, words: int) -> np.ndarray:
    text, starts, ends, bounds = _single_spaced(data, offsets)
    n_words = np.diff(bounds)
    n_shingles = np.where(n_words >= words, n_words - words + 1, np.minimum(n_words, 1))
    doc = np.repeat(np.arange(len(n_words)), n_shingles)
    first = bounds[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(n_shingles) - n_shingles, n_shingles)
    last = first + np.minimum(words, n_words[doc]) - 1
    votes = np.zeros((len(n_words), 64), np.int64)
    for i in range(0, len(doc), COUNTED):
        cuts = zip(starts[first[i:i + COUNTED]].tolist(), ends[last[i:i + COUNTED]].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(text[a:b], SEED) for a, b in cuts], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        own, at = np.unique(doc[i:i + COUNTED], return_index=True)
        votes[own] += np.add.reduceat(bits, at, axis=0, dtype=np.int64)
    return np.packbits(2 * votes > n_shingles[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """``doc`` and the SimHash ``print`` of each text, as a 64-bit number.

    A bit is set if it is in more than half of the hashes (XXH64) of the text's
    shingles of ``words`` lower-case words, repeats included.  A shorter text is
    one shingle; without words the fingerprint is zero.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [_fingerprints(data, offsets, words) for _, data, offsets in arrays.blocks(batch["text"])]
            whole = np.concatenate(prints) if prints else np.empty(0, np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(whole.view(np.int64))], names=["doc", "print"])

    return docs.select(doc_key().alias("doc"), "text").mapInArrow(sign, "doc long, print long")


def _byte_pairs(groups) -> list[tuple[int, int]]:
    return [pair for group in groups for pair in combinations(group, 2)]


def _keys(pairs: list[tuple[int, int]]):
    """A number for each pair of positions (a bit for either) and the bytes there."""
    def byte(position: int):
        return F.shiftrightunsigned("print", 8 * position).bitwiseAND(255)

    return F.explode(F.array(*[F.lit((1 << a | 1 << b) << 16) + byte(a) * 256 + byte(b) for a, b in pairs]))


class _Links:
    """Fingerprints of one list, connected as far as their links go."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints
        self.group = np.arange(len(prints))

    def compare(self, left: np.ndarray, right: np.ndarray) -> Iterator[tuple[int, int]]:
        """Links between ``left`` and ``right`` that connect two groups."""
        for i in range(0, len(left), 64):
            rows = left[i:i + 64]
            differ = self.prints[rows][:, None] ^ self.prints[right][None]
            # Fold each byte into its lowest bit: set if the two differ there.
            spoilt = differ | differ >> np.uint64(4)
            spoilt |= spoilt >> np.uint64(2)
            spoilt |= spoilt >> np.uint64(1)
            likely = np.bitwise_count(spoilt & _LOW_BITS) <= 8 - LEAST_BYTES
            at, other = np.nonzero(likely)
            near = np.bitwise_count(differ[at, other]) <= MOST_BITS
            at, other = at[near], other[near]
            for row, found in zip(rows, np.split(right[other], np.searchsorted(at, np.arange(1, len(rows))))):
                groups, member = np.unique(self.group[found], return_index=True)
                own = self.group[row]
                for joined, far in zip(groups.tolist(), found[member].tolist()):
                    if joined != own:
                        self.group[self.group == joined] = own
                        yield row, far


def _links(lists: DataFrame) -> DataFrame:
    """Links found in each ``node``, of which a ``side`` (0 or 1) is compared
    with the other, or all members with each other where no side is given."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in arrays.whole_groups(batches, "node"):
            node, doc, side = (table[c].to_numpy() for c in ("node", "doc", "side"))
            prints = table["print"].to_numpy().view(np.uint64)
            bounds = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1], [True]]))
            links = []
            for first, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                if end - first == 1:
                    continue
                members = _Links(prints[first:end])
                own, rows = side[first:end], np.arange(end - first)
                sides = (rows, rows) if own[0] < 0 else (rows[own == 0], rows[own == 1])
                links += [(doc[first + a], doc[first + b]) for a, b in members.compare(*sides)]
            if links:
                a, b = np.array(links).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return lists.repartition("node").sortWithinPartitions("node").mapInArrow(compare, "a long, b long")


def _similar(prints: DataFrame) -> DataFrame:
    """Links that connect all fingerprints with ``MOST_BITS`` or fewer differing bits.

    ``prints`` has distinct fingerprints ``print`` and the ``doc`` they stand for.
    """
    def long_lists(rows: DataFrame) -> DataFrame:
        return written(rows.groupBy("node").agg(F.count(F.lit(1)).alias("members")).filter(F.col("members") > LONG_LIST), "long_lists")

    def split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        found = long_lists(rows)
        return rows.join(found, "node", "left_anti"), rows.join(found, "node")

    whole = F.lit(-1).alias("side")
    short, heavy = split(prints.select("doc", "print", _keys(_byte_pairs(_GROUPS)).alias("node")))
    links = _links(short.select("node", "doc", "print", whole))
    # Two further shared bytes may stand anywhere, so every pair of positions has its list.
    deeper = heavy.select("doc", "print", "node", _keys(_byte_pairs([range(8)])).alias("inner"))
    apart = F.shiftright("node", 16).bitwiseAND(F.shiftright("inner", 16)) == 0
    deeper = deeper.filter(apart).select("doc", "print", F.xxhash64("node", "inner").alias("node"))
    short, heavy = split(deeper)
    blocks = F.ceil(F.col("members") / (LONG_LIST // 2))
    dealt = heavy.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("doc", "node"), "blocks"))
    met = dealt.withColumn("met", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    side = F.when(F.col("block") == F.col("met"), -1).when(F.col("block") < F.col("met"), 0).otherwise(1)
    tiles = met.select(F.xxhash64("node", F.least("block", "met"), F.greatest("block", "met")).alias("node"), "doc", "print", side.alias("side"))
    return links.unionByName(_links(short.select("node", "doc", "print", whole).unionByName(tiles)))


def near_duplicate_prints(docs: DataFrame, words: int = 4) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in four bits or fewer.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest doc_id that links lead to, its
    own included.  Texts without words, or null, have the fingerprint zero and
    are linked like any other.  A null doc_id sorts before all others and stays
    null.
    """
    signed = written(fingerprints(docs, words), "fingerprints")
    distinct = written(signed.groupBy("print").agg(F.min("doc").alias("doc")), "distinct_fingerprints")
    groups = connected_components(written(_similar(distinct), "fingerprint_links"))
    placed = distinct.join(groups, F.col("doc") == F.col("node"), "left").select("print", F.coalesce("component", "doc").alias("component"))

    def doc_id(name: str):
        return F.when(F.col(name) != NULL_ID, F.col(name))

    return signed.join(placed, "print").select(
        doc_id("doc").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), doc_id("component").alias("component_id"))
