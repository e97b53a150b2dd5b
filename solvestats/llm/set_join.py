"""Near-duplicate documents by a chosen-path similarity join.

A document is the set of its word shingles.  In each of several independent
trees, documents branch by minwise tokens: at a node's first level by the
shingle with the smallest hash, at the next by the smallest under another hash
function, and so on.  Two documents choose the same branch with a chance equal
to their similarity, so near copies travel together and others part.  Nodes
that have become small are compared exhaustively; ``TREES`` repetitions bring
the chance of missing a pair at the threshold below one in ten thousand.

Equal sets are merged beforehand and count once.  A node that stays large at
full depth mostly holds near copies of one text.  Each of its members is first
compared with the nearest of those closest to the group's common form and with
its own nearest members, which joins most of the group without going through
all pairs.  Then members that are still in different groups are compared.
Nodes too large for one task are dealt into blocks, and every two blocks that
may hold different groups meet.

Comparisons within nodes use signatures, and links are confirmed on the full
shingle sets.  First each document's most similar partner is checked, and then
only those pairs that would join groups not yet connected.  Large nodes come
last: their tasks hold the texts themselves, confirm links on the spot and
return no more of them than join two groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solvestats.llm import arrays
from solvestats.llm.components import connected_components
from solvestats.llm.names import unused_names
from solvestats.llm.repeats import NULL_ID, doc_key
from solvestats.llm.steps import written

TREES, DEPTH = 16, 3
# Nodes up to this size are compared in full; larger ones branch again.
SMALL_NODE = 32
# Members of larger nodes look for their nearest among this many others.
LARGE_NODE = 4096
# Nodes with more than this part of all documents are split between tasks.
HEAVY_SHARE = 16_384
HUBS = 8
# Hubs, and near members, that each member of a large node is compared with,
# and how many if even the nearest may be below the threshold.
CLOSEST, CLOSEST_AT_EDGE = 2, 12
# Shingles whose sets one task compares in full.
BLOCK_SHINGLES = 1 << 22
# The filter that picks out texts has 2,048 pages of 4 KB: 8 MB for any corpus.
FILTER_PAGES, PAGE_BITS = 2_048, 32_768

_TOKENS = np.random.default_rng(92_821).integers(0, 2**63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    Words are runs of bytes other than space and 0x09-0x0D, with A-Z read as
    a-z.  A text of fewer than ``words`` words has its whole word sequence as
    one shingle; one without words has none.
    """
    starts, ends, bounds = arrays.word_spans(data, offsets)
    rolling = arrays.Rolling(arrays.word_tokens(data, starts, ends, lower=True))
    shingles = rolling.every(words)
    for first, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - first >= words:
            own = np.sort(shingles[first:end - words + 1])
            new = np.ones(len(own), bool)
            np.not_equal(own[1:], own[:-1], out=new[1:])
            yield own[new]
        elif end > first:
            yield rolling.at(np.array([first]), end - first)
        else:
            yield shingles[:0]


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    """Per row: set size, two hashes of the whole set, one byte of each
    minwise token, and the node it is in at each level of each tree."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, wholes, tokens = [], [], []
            for _, data, offsets in arrays.blocks(batch["text"]):
                for own in shingle_sets(data, offsets, words):
                    sizes.append(len(own))
                    wholes.append((own.sum(), np.bitwise_xor.reduce(arrays.mix(own + np.uint64(words)))))
                    least = np.zeros(TREES * DEPTH, np.uint64)
                    if len(own):
                        for i in range(0, len(own), 4096):
                            part = (own[None, i:i + 4096] * _TOKENS[:, None]).min(axis=1)
                            least = np.minimum(least, part) if i else part
                    tokens.append(least)
            n = len(sizes)
            whole = np.array(wholes, np.uint64).reshape(n, 2).view(np.int64)
            least = arrays.mix(np.array(tokens, np.uint64).reshape(n, TREES, DEPTH))
            nodes = np.empty_like(least)
            path = np.broadcast_to(np.arange(TREES, dtype=np.uint64), (n, TREES))
            for level in range(DEPTH):
                path = nodes[:, :, level] = arrays.mix((path + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) ^ least[:, :, level])
            marks = (least & np.uint64(0xFF)).astype(np.uint8).reshape(n, -1)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], batch["doc"], pa.array(sizes, pa.int64()), pa.array(whole[:, 0]), pa.array(whole[:, 1]),
                pa.array([m.tobytes() for m in marks], pa.binary()),
                pa.array([p.tobytes() for p in nodes.reshape(n, -1)], pa.binary()),
            ], names=["doc_id", "doc", "n_shingles", "set_a", "set_b", "marks", "nodes"])

    return docs.mapInArrow(sign, "doc_id long, doc long, n_shingles long, set_a long, set_b long, marks binary, nodes binary")


def _in_nodes(sets: DataFrame, most: int) -> DataFrame:
    """One row per set and tree: its node, of about ``most`` sets or fewer,
    and those at deeper levels.

    Nodes larger than that at full depth are dealt into several;
    ``_between_groups`` compares their members across these.
    """
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = np.frombuffer(b"".join(batch["nodes"].to_pylist()), np.int64).reshape(-1, DEPTH)
            own = np.repeat(np.arange(batch.num_rows), TREES)
            rows = batch.select(["doc", "n_shingles", "marks"]).take(pa.array(own))
            yield pa.RecordBatch.from_arrays([*rows.columns, *(pa.array(c) for c in nodes.T.copy())],
                                             names=["doc", "n_shingles", "marks", "k0", "k1", "k2"])

    placed = sets.mapInArrow(spread, "doc long, n_shingles long, marks binary, k0 long, k1 long, k2 long")

    def heavy(rows: DataFrame, node: str, members: str) -> DataFrame:
        counted = rows.groupBy(node).agg(F.count(F.lit(1)).alias(members)).filter(F.col(members) > most)
        # At most TREES * HEAVY_SHARE nodes hold so many of the documents.
        return F.broadcast(counted)

    placed = placed.join(heavy(placed, "k0", "in_k0"), "k0", "left")
    placed = placed.join(heavy(placed.filter("in_k0 IS NOT NULL"), "k1", "in_k1"), "k1", "left")
    placed = placed.join(heavy(placed.filter("in_k1 IS NOT NULL"), "k2", "in_k2"), "k2", "left")
    part = F.xxhash64("k2", F.pmod(F.xxhash64("doc", "k2"), F.ceil(F.col("in_k2") / most)))
    node = (F.when(F.col("in_k0").isNull(), F.col("k0")).when(F.col("in_k1").isNull(), F.col("k1"))
            .when(F.col("in_k2").isNull(), F.col("k2")).otherwise(part))
    return placed.select("doc", "n_shingles", "marks", node.alias("node"), "k1", "k2")


class _Comparer:
    """Finds likely pairs among documents that share a node."""

    def __init__(self, percent: int):
        share, n = percent / 100, TREES * DEPTH
        # Pairs at the threshold agree less with a chance of one in a million.
        self.least = share * n - 4.7 * math.sqrt(n * share * (1 - share))
        self.edge = share * n + 0.5 * math.sqrt(n * share * (1 - share))
        self.percent = percent

    def _likely(self, docs, sizes, marks, a, b):
        """Agreement of pairs that may reach the threshold, by size and marks."""
        fit = 100 * np.minimum(sizes[a], sizes[b]) >= self.percent * np.maximum(sizes[a], sizes[b])
        fit &= docs[a] != docs[b]
        a, b = a[fit], b[fit]
        agree = (marks[a] == marks[b]).sum(axis=1)
        fit = agree >= self.least
        return a[fit], b[fit], agree[fit]

    def _large(self, docs, sizes, marks, own):
        """Pairs of a large node: each member with the hubs and its nearest."""
        mine = marks[own]
        common = np.array([np.bincount(column, minlength=256).argmax() for column in mine.T], np.uint8)
        central = own[np.argsort(-(mine == common).sum(axis=1), kind="stable")]
        # The most central members, and others from the same tenth.
        spread = np.linspace(0, max(len(own) // 10, HUBS) - 1, HUBS).astype(int)
        hubs = np.unique(np.concatenate([central[:HUBS], central[spread]]))
        pairs = [(np.repeat(hubs, len(hubs)), np.tile(hubs, len(hubs)))]

        def closest(rows, others):
            agree = np.zeros((len(rows), len(others)), np.int16)
            for column in range(marks.shape[1]):
                agree += marks[rows, column][:, None] == marks[others, column][None]
            agree[rows[:, None] == others[None]] = -1
            count = min(CLOSEST_AT_EDGE, len(others))
            best = np.argpartition(agree, -count, axis=1)[:, -count:]
            found = np.take_along_axis(agree, best, axis=1)
            order = np.argsort(-found, axis=1, kind="stable")
            wanted = (found.max(axis=1) < self.edge)[:, None] | (np.arange(count) < CLOSEST)
            which, rank = np.nonzero(wanted)
            pairs.append((rows[which], others[best[which, order[which, rank]]]))

        for first in range(0, len(own), LARGE_NODE):
            others = own[first:first + LARGE_NODE]
            for i in range(0, len(others), 64):
                closest(others[i:i + 64], hubs)
                closest(others[i:i + 64], others)
        a, b = (np.concatenate(x) for x in zip(*pairs))
        return self._likely(docs, sizes, marks, a, b)

    def pairs(self, docs, sizes, marks, keys):
        """``keys``: the node at each level, rows of a first node together."""
        key = keys[0]
        for deeper in keys[1:]:
            _, which, members = np.unique(key, return_inverse=True, return_counts=True)
            key = np.where(members[which] > SMALL_NODE, deeper, key)
        order = np.argsort(key, kind="stable")
        ranked = key[order]
        start = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
        members = np.diff(start, append=len(ranked))
        small = np.repeat(members <= SMALL_NODE, members)
        for step in range(1, SMALL_NODE):
            near = np.flatnonzero((ranked[step:] == ranked[:-step]) & small[step:])
            if not len(near):
                break
            yield self._likely(docs, sizes, marks, order[near], order[near + step])
        for at in np.flatnonzero(members > SMALL_NODE):
            yield self._large(docs, sizes, marks, order[start[at]:start[at] + members[at]])

    def joins(self, docs, sizes, marks, sets, group):
        """Confirmed links between groups of one node, as many as join two.

        ``sets`` are the shingles of each row and ``group`` its group so far.
        """
        _, group, members = np.unique(group, return_inverse=True, return_counts=True)
        # The largest group comes last; nothing within it is compared.
        largest = group == members.argmax()
        own = np.argsort(largest, kind="stable")
        columns = np.ascontiguousarray(marks[own].T)
        for i in range(0, int((~largest).sum()), 64):
            agree = np.zeros((len(own[i:i + 64]), len(own) - i), np.uint8)
            for column in columns:
                agree += column[i:i + 64, None] == column[None, i:]
            for row, likely in zip(own[i:i + 64], agree >= self.least):
                others = own[i:][likely]
                others = others[100 * np.minimum(sizes[row], sizes[others]) >= self.percent * np.maximum(sizes[row], sizes[others])]
                while len(others := others[group[others] != group[row]]):
                    some, others = others[:64], others[64:]
                    for other in some[self._similar(sets[row], [sets[o] for o in some])]:
                        if group[other] != group[row]:
                            group[group == group[other]] = group[row]
                            yield docs[row], docs[other]

    def _similar(self, own, others):
        """Which of the sets ``others`` reach the threshold with ``own``."""
        lengths = np.array([len(o) for o in others])
        every = np.concatenate(others)
        found = own[np.minimum(np.searchsorted(own, every), len(own) - 1)] == every
        shared = np.add.reduceat(found, np.cumsum(lengths) - lengths, dtype=np.int64)
        return 100 * shared >= self.percent * (len(own) + lengths - shared)


def _candidates(sets: DataFrame, percent: int, most: int) -> DataFrame:
    """Likely pairs ``a`` > ``b`` of all small nodes, and the closest of larger
    ones, with the number of agreeing tokens."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        comparer = _Comparer(percent)
        for table in arrays.whole_groups(batches, "node"):
            docs, sizes, *keys = (table[c].to_numpy() for c in ("doc", "n_shingles", "node", "k1", "k2"))
            for a, b, agree in comparer.pairs(docs, sizes, _marks(table), keys):
                if len(a):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.maximum(docs[a], docs[b])), pa.array(np.minimum(docs[a], docs[b])),
                         pa.array(agree.astype(np.int32))], names=["a", "b", "agree"])

    together = _in_nodes(sets, most).repartition("node").sortWithinPartitions("node")
    return together.mapInArrow(compare, "a long, b long, agree int").groupBy("a", "b").agg(F.first("agree").alias("agree"))


def _marks(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["marks"].to_pylist()), np.uint8).reshape(table.num_rows, -1)


def _between_groups(sets: DataFrame, groups: DataFrame, texts_of, words: int, percent: int, most: int, above: int) -> DataFrame:
    """Links between different ``groups`` in nodes that hold more than ``above``
    sets at full depth.

    A node of more than ``most`` sets, or of very long texts, is dealt into blocks,
    those of its largest group apart from the others.  Every two blocks meet in
    one task, except two of the largest group, so a node of near copies is not
    squared.
    """
    def last(tree):
        return F.xxhash64(F.substr("nodes", (tree * DEPTH + DEPTH - 1) * 8 + 1, F.lit(8)))

    def load():
        """How many blocks a set of rows needs."""
        return F.greatest(F.count(F.lit(1)) / most, F.sum("n_shingles") / BLOCK_SHINGLES)

    rows = sets.join(groups.toDF("doc", "group"), "doc", "left").select(
        "doc", "n_shingles", "marks", F.coalesce("group", "doc").alias("group"),
        F.explode(F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), last)).alias("full"))
    mixed = written(
        rows.groupBy("full").agg(F.count(F.lit(1)).alias("members"), load().alias("load"), F.min("group").alias("low"), F.max("group").alias("high"))
        .filter((F.col("members") > above) & (F.col("low") != F.col("high"))).select("full", "load"), "mixed_nodes")
    rows = rows.join(mixed, "full")
    largest = (
        rows.filter("load > 1").groupBy("full", "group").agg(load().alias("load"))
        .groupBy("full").agg(F.max(F.struct("load", "group")).alias("largest")))
    inside = F.coalesce(F.col("group") == F.col("largest.group"), F.lit(False))
    n_inside = F.coalesce("largest.load", F.lit(0.0))
    rows = rows.join(largest, "full", "left").select(
        "full", "doc", "n_shingles", "marks", "group", inside.alias("inside"), F.xxhash64("doc", "full").alias("deal"),
        F.ceil(n_inside).alias("first"), F.greatest(F.ceil(F.col("load") - n_inside), F.lit(1)).alias("others"))
    block = F.when(F.col("inside"), F.expr("pmod(deal, first)")).otherwise(F.expr("first + pmod(deal, others)"))
    met = F.explode(F.sequence(F.when(F.col("inside"), F.col("first")).otherwise(0), F.expr("first + others - 1")))
    rows = rows.withColumn("block", block).withColumn("met", met)
    node = F.xxhash64("full", F.least("block", "met"), F.greatest("block", "met"))
    placed = written(rows.select("doc", "n_shingles", "marks", "group", node.alias("node")), "node_blocks")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        comparer = _Comparer(percent)
        for table in arrays.whole_groups(batches, "node"):
            node, docs, sizes, group = (table[c].to_numpy() for c in ("node", "doc", "n_shingles", "group"))
            marks, texts = _marks(table), table["text"]
            bounds = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1], [True]]))
            links = []
            for first, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                own = slice(first, end)
                if (group[own] == group[first]).all():
                    continue
                text = texts.slice(first, end - first).combine_chunks()
                held = [s for _, data, offsets in arrays.blocks(text) for s in shingle_sets(data, offsets, words)]
                links += comparer.joins(docs[own], sizes[own], marks[own], held, group[own])
            if links:
                a, b = np.array(links).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    with_texts = placed.join(texts_of(placed), "doc")
    return with_texts.repartition("node").sortWithinPartitions("node").mapInArrow(join, "a long, b long")


def _mostly_in(texts: DataFrame, docs: DataFrame) -> DataFrame:
    """The ``texts`` whose ``doc`` is in ``docs``, and a few others.

    A bitmap of hashed ids goes to every task, so no text is shuffled.  The more
    ids there are, the more other texts pass; none of the wanted ones is lost.
    """
    place = F.pmod(F.xxhash64("doc"), F.lit(FILTER_PAGES * PAGE_BITS))
    page, bit = F.floor(place / PAGE_BITS), place % PAGE_BITS
    # Dealt by page before they are set, or every task would send all pages.
    bits = docs.select(page.alias("page"), bit.alias("bit")).distinct().repartition("page").groupBy("page").agg(
        F.bitmap_construct_agg("bit").alias("bits"))
    byte = F.conv(F.hex(F.substr("bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return texts.join(F.broadcast(bits), (page == F.col("page")) & (F.getbit(byte, (bit % 8).cast("int")) == 1), "left_semi")


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            sides = [[own for _, data, offsets in arrays.blocks(batch[c]) for own in shingle_sets(data, offsets, words)]
                     for c in ("text_a", "text_b")] if batch.num_rows else [[], []]
            for x, y in zip(*sides):
                both = np.sort(np.concatenate([x, y]))
                shared = int((both[1:] == both[:-1]).sum())
                good.append(shared > 0 and 100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    with_a = pairs.select("a", "b").join(texts.toDF("a", "text_a"), "a")
    with_both = with_a.join(texts.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b")
    return with_both.mapInArrow(confirm, "a long, b long")


def _grouped(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per row its ``doc_id`` (never null), ``text_hash``, ``n_shingles``, and the same two
    of the ``leader`` of its group, the row with the smallest doc_id.

    Inside, texts are told apart by their hash, so that different ones may share
    a doc_id, and copies are looked at once.
    """
    texts = docs.select(doc_key().alias("doc_id"), F.xxhash64("text").alias("doc"), "text")
    signed = written(_signatures(texts, words), "shingle_signatures")
    same_set = ["set_a", "set_b", "n_shingles"]
    sets = written(signed.filter("n_shingles > 0").groupBy(*same_set).agg(
        F.min(F.struct("doc_id", "doc")).alias("leader"), F.first("marks").alias("marks"), F.first("nodes").alias("nodes"))
        .withColumn("doc", F.col("leader.doc")), "distinct_sets")
    most = max(LARGE_NODE, signed.count() // HEAVY_SHARE)
    pairs = written(_candidates(sets, percent, most), "likely_pairs")

    def texts_of(docs: DataFrame) -> DataFrame:
        return written(_mostly_in(texts.select("doc", "text"), docs.select("doc")).distinct(), "likely_texts")

    suspects = texts_of(pairs.select(F.explode(F.array("a", "b")).alias("doc")))

    # Each document's most similar partner; equal ones meet at the smallest.
    either = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "agree"))
    nearest = either.groupBy("a").agg(F.max_by("b", F.struct("agree", F.bitwise_not("b"))).alias("b"))
    first = written(_confirmed(nearest.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                                   suspects, words, percent), "links")
    groups = connected_components(first)
    apart = (
        pairs.join(groups.toDF("a", "group_a"), "a", "left").join(groups.toDF("b", "group_b"), "b", "left")
        .filter(F.coalesce("group_a", "a") != F.coalesce("group_b", "b"))
    )
    links = first.unionByName(written(_confirmed(apart, suspects, words, percent), "links"))
    groups = connected_components(links)

    # Large nodes again, for links between groups that the closest pairs left apart.
    missed = written(_between_groups(sets, groups, texts_of, words, percent, most, min(most, SMALL_NODE)), "links")
    groups = connected_components(groups.toDF("a", "b").unionByName(missed))

    placed = written(sets.select(*same_set, "doc", "leader").join(groups, F.col("doc") == F.col("node"), "left").select(
        *same_set, "leader", F.coalesce("component", "doc").alias("component")), "placed_sets")
    leaders = placed.groupBy("component").agg(F.min("leader").alias("leader"))
    own = F.struct("doc_id", "doc")
    return signed.select("doc_id", "doc", *same_set).join(placed.drop("leader").join(leaders, "component"), same_set, "left").select(
        "doc_id", F.col("doc").alias("text_hash"), "n_shingles", F.coalesce("leader", own).alias("leader"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar shingle sets.

    Two documents are linked if the intersection of their sets of
    ``words``-word shingles is at least ``percent`` percent of the union.
    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest doc_id that links lead to, its own included)
    and ``kept`` (it is that one).  Null and wordless texts are linked with
    nothing.  A null doc_id sorts before all others and stays null; several
    texts under one doc_id are each placed by their own links.
    """
    def doc_id(name: str):
        return F.when(F.col(name) != NULL_ID, F.col(name))

    return _grouped(docs, words, percent).select(
        doc_id("doc_id").alias("doc_id"), "n_shingles", doc_id("leader.doc_id").alias("component_id"),
        (F.col("doc_id") == F.col("leader.doc_id")).alias("kept"))


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates (the one
    with the smallest doc_id).  Different texts that share a doc_id, or have
    none, are judged apart; of rows equal in both one is kept."""
    id_name, text_name = unused_names(docs, 2)
    rows = _grouped(docs, words, percent).filter((F.col("doc_id") == F.col("leader.doc_id")) & (F.col("text_hash") == F.col("leader.doc")))
    kept = rows.select(F.col("doc_id").alias(id_name), F.col("text_hash").alias(text_name)).distinct()
    return docs.dropDuplicates(["doc_id", "text"]).join(
        kept, (doc_key() == F.col(id_name)) & (F.xxhash64("text") == F.col(text_name)), "left_semi")
