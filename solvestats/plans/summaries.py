"""Figures over long periods from small summaries that are stored once.

A summary of a day or month holds exact sums and a sketch that can be merged:
quantiles of members' daily points (KLL), or the set of active members (HLL).
Longer periods are put together from summaries, without reading events again.
When events arrive late, only the summaries of their days or months are renewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, LongType, StructField, StructType

from solvestats.streaming.sink import KeyedTable

# Ranks are off by 0.2 % or so with this size, counts by 0.8 % (one standard error).
QUANTILE_SIZE = 2_000
DISTINCT_BITS = 14

_DAYS = StructType([
    StructField("day", DateType()), StructField("member_days", LongType()), StructField("points", LongType()),
    StructField("max_points", LongType()), StructField("quantiles", BinaryType())])
_MONTHS = StructType([
    StructField("month", DateType()), StructField("events", LongType()), StructField("members", BinaryType())])


def daily_points_table(path: str) -> KeyedTable:
    return KeyedTable(path, _DAYS, ["day"])


def monthly_members_table(path: str) -> KeyedTable:
    return KeyedTable(path, _MONTHS, ["month"])


def _of(events: DataFrame, period: str, late: DataFrame | None) -> DataFrame:
    """Events with their ``period``, limited to those that ``late`` events touch."""
    start = F.to_date(F.date_trunc(period, "event_dt")).alias(period)
    rows = events.select("*", start)
    return rows if late is None else rows.join(late.select(start).distinct(), period, "left_semi")


def summarise_days(events: DataFrame, table: KeyedTable, batch: int, late: DataFrame | None = None) -> None:
    """Store a summary of the points that each member gained on each day.

    ``events`` holds all events; with ``late``, the events that are new among
    them, only the summaries of their days are written again.
    """
    per_member = _of(events, "day", late).groupBy("link", "day").agg(F.coalesce(F.sum("points"), F.lit(0)).alias("points"))
    table.write_batch(per_member.groupBy("day").agg(
        F.count(F.lit(1)).alias("member_days"), F.sum("points").alias("points"), F.max("points").alias("max_points"),
        F.kll_sketch_agg_bigint("points", QUANTILE_SIZE).alias("quantiles")), batch)


def points_by_period(days: DataFrame) -> DataFrame:
    """Points per member and active day, for each month, each year and overall."""
    periods = F.array(F.date_format("day", "yyyy-MM"), F.date_format("day", "yyyy"), F.lit("all"))
    whole = days.select("*", F.explode(periods).alias("period")).groupBy("period").agg(
        F.sum("member_days").alias("member_days"), F.sum("points").alias("points"), F.max("max_points").alias("max_points"),
        F.kll_merge_agg_bigint("quantiles", QUANTILE_SIZE).alias("quantiles"))

    def quantile(p: float):
        return F.kll_sketch_get_quantile_bigint("quantiles", F.lit(p)).cast("long")

    return whole.select(
        "period", "member_days", (F.col("points") / F.col("member_days")).alias("mean_points"),
        quantile(0.5).alias("median_points"), quantile(0.9).alias("p90_points"), "max_points")


def summarise_months(events: DataFrame, table: KeyedTable, batch: int, late: DataFrame | None = None) -> None:
    """Store which members were active in each month, as a sketch, and their events.

    ``late`` limits the work as in ``summarise_days``.
    """
    table.write_batch(_of(events, "month", late).groupBy("month").agg(
        F.count(F.lit(1)).alias("events"), F.hll_sketch_agg("link", DISTINCT_BITS).alias("members")), batch)


def trailing_year(months: DataFrame) -> DataFrame:
    """Members active in each month, and in the twelve months that end with it.

    Months without events between the first and the last have rows too.
    """
    def later(n: int):
        return F.add_months("month", n)

    last = months.agg(F.max("month")).scalar()
    every = F.explode(F.sequence(F.col("month"), F.least(later(11), last), F.expr("INTERVAL 1 MONTH")))
    reached = months.select(every.alias("month"), F.col("month").alias("of"), "events", "members")
    # A gap longer than a year has months that no summary reaches.
    span = months.agg(F.min("month").alias("first"), F.max("month").alias("last")).filter("first IS NOT NULL").select(
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    counted = reached.groupBy("month").agg(
        F.max(F.when(F.col("of") == F.col("month"), F.hll_sketch_estimate("members"))).alias("active_month"),
        F.hll_sketch_estimate(F.hll_union_agg("members")).alias("active_12_months"), F.sum("events").alias("events_12_months"))
    figures = ["active_month", "active_12_months", "events_12_months"]
    return span.join(counted, "month", "left").select("month", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in figures])
