"""Hard negatives: for a vector and one like it, similar vectors of other classes.

Scores are inner products of vectors whose components are rounded down to whole
numbers, so they are exact.  Working them out for all rows is avoided by
one-bit codes.  A vector's distance from a centre near it is turned by a random
rotation, and of each component only the sign is kept, together with how well
the signs line up with what they stand for.  Counting common bits of a code and
an anchor estimates the score.  What the code leaves out is perpendicular to
it, so by the Cauchy-Schwarz inequality the true score lies in an interval of
known width around the estimate.  Rows whose interval rules them out are
skipped, all others are scored, and none that counts is lost.

Anchors and rows are dealt into blocks, and every block of anchors meets every
block of rows in one task, which returns its few best.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solvestats.llm.steps import written
from solvestats.session import default_parallelism

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
# A negative scores at least and at most this share of its positive, in percent.
LEAST_SHARE, MOST_SHARE = 50, 95
# Vectors the centres are fitted on.
FIT_ROWS, CENTRES = 20_000, 16
BLOCK_ROWS, BLOCK_ANCHORS = 50_000, 5_000
# Bits of an anchor's components when it is compared with codes.
LEVEL_BITS = 6


@dataclass
class Codes:
    """One-bit codes around ``centres``, after the rotation ``turn``."""

    centres: np.ndarray
    turn: np.ndarray

    @staticmethod
    def fit(sample: np.ndarray) -> Codes:
        random = np.random.default_rng(5)
        centres = sample[random.choice(len(sample), min(CENTRES, len(sample)), replace=False)]
        for _ in range(10):
            own = _nearest(sample, centres)
            centres = np.array([sample[own == i].mean(axis=0) if (own == i).any() else c for i, c in enumerate(centres)])
        turn, _ = np.linalg.qr(random.standard_normal((sample.shape[1],) * 2))
        return Codes(centres, turn)

    def encode(self, vectors: np.ndarray) -> Coded:
        centre = _nearest(vectors, self.centres)
        away = vectors - self.centres[centre]
        turned = away @ self.turn
        length = np.linalg.norm(away, axis=1)
        # The part of the vector along its code; the rest is perpendicular to it.
        along = np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])
        rest = np.sqrt(np.maximum(length**2 - along**2, 0))
        return Coded(centre, _words(turned > 0), along, rest, (self.centres[centre] * away).sum(axis=1))


@dataclass
class Coded:
    centre: np.ndarray
    signs: np.ndarray
    along: np.ndarray
    rest: np.ndarray
    # Inner product of the centre and the way from it to the vector.
    to_centre: np.ndarray


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1)[None] - 2 * vectors @ centres.T).argmin(axis=1)


def _words(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit numbers."""
    packed = np.packbits(bits, axis=1)
    out = np.zeros((len(bits), -(-packed.shape[1] // 8) * 8), np.uint8)
    out[:, :packed.shape[1]] = packed
    return out.view(np.uint64)


def intervals(codes: Codes, coded: Coded, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product that each coded vector may have with ``anchor``."""
    n = codes.turn.shape[0]
    middle, spread = np.empty(len(coded.centre)), np.empty(len(coded.centre))
    for i in np.unique(coded.centre):
        rows = np.flatnonzero(coded.centre == i)
        centre = codes.centres[i]
        asked = (anchor - centre) @ codes.turn
        least = asked.min()
        step = (asked.max() - least) / (2**LEVEL_BITS - 1) or 1.0
        levels = np.rint((asked - least) / step).astype(np.int64)
        # Sum of the levels where a code has its bit set, one bit of them at a time.
        common = np.zeros(len(rows))
        for bit in range(LEVEL_BITS):
            plane = _words((levels >> bit & 1)[None].astype(bool))
            common += 2.0**bit * np.bitwise_count(coded.signs[rows] & plane).sum(axis=1)
        ones = np.bitwise_count(coded.signs[rows]).sum(axis=1)
        # The anchor's inner product with the code, as a vector of length 1.
        dot = (2 * (least * ones + step * common) - n * least - step * levels.sum()) / np.sqrt(n)
        rounded = step / 2 * np.sqrt(n)
        across = np.sqrt(np.maximum((asked**2).sum() - np.maximum(np.abs(dot) - rounded, 0) ** 2, 0))
        middle[rows] = anchor @ centre + coded.to_centre[rows] + coded.along[rows] * dot
        spread[rows] = coded.along[rows] * rounded + coded.rest[rows] * across
    # Room for the rounding of floating-point sums.
    spread += 1e-6 * (1 + np.abs(middle) + spread)
    return middle - spread, middle + spread


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(-1, width)


def _scores(rows: dict, some: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Inner products of ``some`` rows with ``anchor``, exact in whole numbers."""
    vectors = rows["vector"]
    # Doubles hold these sums exactly and are much faster to multiply.
    if rows["greatest"] * float(np.abs(anchor).max()) * vectors.shape[1] < 2**53:
        vectors, anchor = rows["doubles"], anchor.astype(np.float64)
    # Picking out many rows costs more than scoring all.
    scores = (vectors @ anchor)[some] if 8 * len(some) > len(vectors) else vectors[some] @ anchor
    return scores.astype(np.int64)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` greatest scores, ties by smaller id."""
    near = _like(scores, scores, k)
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


def _like(low: np.ndarray, high: np.ndarray, k: int) -> np.ndarray:
    """Rows that may be among the ``k`` with the greatest scores."""
    if len(low) <= k:
        return np.arange(len(low))
    return np.flatnonzero(high >= np.partition(low, -k)[-k])


def _positives(codes: Codes, k: int) -> Callable:
    def find(rows: dict, coded: Coded, anchor: dict) -> Iterator[tuple]:
        own = np.flatnonzero((rows["label"] == anchor["label"]) & (rows["vec_id"] != anchor["vec_id"]))
        if not len(own):
            return
        low, high = intervals(codes, _part(coded, own), anchor["vector"])
        own = own[_like(low, high, k)]
        scores = _scores(rows, own, anchor["vector"])
        for i in _best(rows["vec_id"][own], scores, k):
            yield anchor["vec_id"], None, int(rows["vec_id"][own[i]]), int(scores[i])
    return find


def _negatives(codes: Codes, k: int) -> Callable:
    def find(rows: dict, coded: Coded, anchor: dict) -> Iterator[tuple]:
        other = np.flatnonzero(rows["label"] != anchor["label"])
        if not len(other):
            return
        low, high = intervals(codes, _part(coded, other), anchor["vector"])
        wanted, maybe = [], np.zeros(len(other), bool)
        for positive in anchor["positives"]:
            least, most = -(-LEAST_SHARE * positive // 100), MOST_SHARE * positive // 100
            fit = np.flatnonzero((high >= least) & (low <= most))
            # Rows that surely count push out those that surely score less.
            sure = np.where((high[fit] <= most) & (low[fit] >= least), low[fit], -np.inf)
            maybe[fit[_like(sure, high[fit], k)]] = True
            wanted.append((positive, least, most))
        # Scored once for all positives.
        own = other[maybe]
        scores = _scores(rows, own, anchor["vector"])
        for positive, least, most in wanted:
            fit = np.flatnonzero((scores >= least) & (scores <= most))
            for i in fit[_best(rows["vec_id"][own[fit]], scores[fit], k)]:
                yield anchor["vec_id"], positive, int(rows["vec_id"][own[i]]), int(scores[i])
    return find


def _part(coded: Coded, rows: np.ndarray) -> Coded:
    return Coded(*(getattr(coded, name)[rows] for name in ("centre", "signs", "along", "rest", "to_centre")))


def _compared(rows: DataFrame, anchors: DataFrame, codes: Codes, blocks: int, anchor_blocks: int, find: Callable) -> DataFrame:
    """What ``find`` yields for every anchor in every block of rows."""
    width = codes.turn.shape[0]

    def compare(keys, own: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if own.num_rows and asked.num_rows:
            held = {"vec_id": own["vec_id"].to_numpy(), "label": own["label"].to_numpy(), "vector": _matrix(own["vector"], width)}
            held |= {"doubles": held["vector"].astype(np.float64), "greatest": float(np.abs(held["vector"]).max())}
            coded = codes.encode(held["doubles"])
            for vec_id, label, vector, positives in zip(*(asked[c].to_pylist() for c in ("vec_id", "label", "vector", "positives"))):
                anchor = {"vec_id": vec_id, "label": label, "vector": np.array(vector, np.int64), "positives": positives}
                found += find(held, coded, anchor)
        columns = zip(*found) if found else [[]] * 4
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "positive_score", "vec_id", "score"])

    def dealt(table: DataFrame, n: int, others: int, names: list[str]) -> DataFrame:
        return table.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(n).cast("long")).alias(names[0]),
                            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(names[1]))

    return dealt(rows, blocks, anchor_blocks, ["row", "col"]).groupBy("row", "col").cogroup(
        dealt(anchors, anchor_blocks, blocks, ["col", "row"]).groupBy("row", "col")
    ).applyInArrow(compare, "anchor_id long, positive_score long, vec_id long, score long")


def _usable(vectors: DataFrame) -> DataFrame:
    """One row per vec_id with whole numbers for components."""
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("embedding") > 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.struct(F.col("label").cast("long").alias("label"), F.transform(x, lambda c: F.floor(c * SCALE)).alias("vector")).alias("row"))
    rows = written(rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "whole_vectors")
    # Vectors of another length than most have no inner product with them.
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.filter(F.size("vector") == (lengths.length if lengths else 0))


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """Hard negatives of the rows of ``vectors`` for which ``anchors`` holds.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``.  A row's score is the inner
    product with the anchor of their components, each times ``SCALE`` and
    rounded down.  Higher scores come first, ties go to the smaller vec_id.
    For each anchor and each of its first ``positives`` rows of its label, the
    first ``negatives`` rows of other labels count that score 50 to 95 % of the
    positive.  Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without a vec_id or label, and vectors that are null, empty, of another
    length than most or hold null or non-finite components, take no part.  Of
    rows that share a vec_id, the smallest by label and vector counts.
    """
    spark = vectors.sparkSession
    rows = _usable(vectors)
    n, n_anchors = rows.count(), rows.filter(anchors).count()
    if not n_anchors:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_ROWS).toArrow()["vector"]
    codes = Codes.fit(_matrix(sample, len(sample[0])).astype(np.float64))
    # Small tables are dealt into one block per core.
    blocks = max(-(-n // BLOCK_ROWS), min(default_parallelism(spark), -(-n // 1_000)))
    anchor_blocks = -(-n_anchors // BLOCK_ANCHORS)

    asked = written(rows.filter(anchors).withColumn("positives", F.lit(None).cast("array<long>")), "anchors")
    first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    like = written(_compared(rows, asked, codes, blocks, anchor_blocks, _positives(codes, positives))
                   .withColumn("place", F.row_number().over(first)).filter(F.col("place") <= positives)
                   .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    scores = like.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("positives"))
    asked = written(asked.drop("positives").join(scores, "vec_id"), "anchors")
    unlike = _compared(rows, asked, codes, blocks, anchor_blocks, _negatives(codes, negatives))
    ranked = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("score"), "vec_id")
    unlike = unlike.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= negatives)
    return like.join(unlike, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
