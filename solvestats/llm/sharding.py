"""Stable sharding of records by rendezvous hashing.

Every record scores every shard with a hash of its key and the shard's
number, and goes to the shard with the best score.  A shard's score does not
depend on the others, so an added shard takes records only into itself and a
removed one gives up only its own.  Weights scale the scores, so a shard of
weight two receives twice the records of a shard of weight one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solvestats.session import cut_lineage

SHARDS = 24
# Records numbered together when places within a shard are given out.
SLOT_BLOCK = 100_000


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) of each key.

    The hash, read as a number u between 0 and 1, costs ``-ln(u) / weight``;
    the cheapest shard wins, the smaller number on a tie.  Null keys share
    one shard.
    """
    def cost(shard: int) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.ln(u) / float(weights[shard])).alias("cost"), F.lit(shard).alias("shard"))

    costs = [cost(shard) for shard in range(len(weights))]
    return (F.least(*costs) if len(costs) > 1 else costs[0])["shard"]


def with_slots(records: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """``records`` with ``slot``: gapless numbers from 0 within each ``group``.

    Groups are split into blocks by hash, so that no task numbers a whole
    group; each block starts where the ones before it end.
    """
    blocks = max(1, -(-records.count() // SLOT_BLOCK))
    dealt = records.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(group, "_block").agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_start", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows")
    )
    inside = Window.partitionBy(group, "_block").orderBy(*order)
    return (
        dealt.withColumn("_row", F.row_number().over(inside) - 1)
        .join(starts, [group, "_block"])
        .withColumn("slot", (F.col("_start") + F.col("_row")).cast("long"))
        .drop("_block", "_start", "_row")
    )


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Each document's shard, and its shard if there were one more.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8),
    ``text_crc32``, ``law`` ("key": the doc_id and the number of shards
    decide), ``shard``, ``slot`` (gapless from 0 within the shard) and
    ``grown_shard``.  A null text is empty; rows with a null doc_id share a
    shard; repeated rows each take a slot.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), [1.0] * shards).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"),
    )
    # The texts are read once; numbering works on the narrow rows.
    slotted = with_slots(cut_lineage(placed, "placed_documents"), "shard", ["doc_id", "size", "text_crc32"])
    return slotted.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
