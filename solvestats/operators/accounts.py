"""Per-account activity summaries and counts of active accounts.

Distinct counts are written as two grouped aggregations (first per account and
year, then per year) instead of ``countDistinct`` next to other aggregates,
which would make Spark expand every input row once per distinct column.

The smallest name of an account is taken from rows summed per name.  Next to
sums over all events, a smallest text would make Spark sort every event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _per_link_year(events: DataFrame) -> DataFrame:
    per_name = events.filter(F.col("year").isNotNull()).groupBy("link", "year", "name").agg(
        F.sum("points").alias("points"),
        F.count_if(F.col("event_type") == "exercise").alias("exercises"),
        F.count_if(F.col("event_type") == "problem").alias("problems"),
        F.count(F.lit(1)).alias("events"),
        F.min("event_dt").alias("first_event"),
        F.max("event_dt").alias("last_event"),
    )
    return per_name.groupBy("link", "year").agg(
        F.min("name").alias("name"),
        F.coalesce(F.sum("points"), F.lit(0)).cast("long").alias("points"),
        *[F.sum(c).alias(c) for c in ("exercises", "problems", "events")],
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
    )


def member_yearly_points(events: DataFrame) -> DataFrame:
    """Points, exercises, problems and events of each account in each active year.

    ``name`` is the smallest name seen for the link that year.
    """
    return _per_link_year(events).select(
        "link", F.col("year").cast("int"), "name", "points", "exercises", "problems", "events"
    )


def member_activity_summary(events: DataFrame) -> DataFrame:
    """Lifetime activity of each account: events, points, problems, first and
    last solve, and the number of distinct active years."""
    return _per_link_year(events).groupBy("link").agg(
        F.min("name").alias("name"),
        F.sum("events").cast("long").alias("events"),
        F.sum("points").cast("long").alias("points"),
        F.sum("problems").cast("long").alias("problems"),
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
        F.count(F.lit(1)).alias("active_years"),
    )


def active_members_per_year(events: DataFrame) -> DataFrame:
    """Distinct accounts with at least one event, and event rows, per year."""
    per = events.filter(F.col("year").isNotNull()).groupBy("year", "link").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per.groupBy("year").agg(
        F.count(F.lit(1)).alias("active_members"), F.sum("n").cast("long").alias("events")
    ).select(F.col("year").cast("int"), "active_members", "events")


def approx_active_members_per_year(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct accounts per year (HyperLogLog++), exact event count.

    Each task keeps a fixed-size sketch per year, so the shuffle and memory do
    not grow with the number of accounts; ``rsd`` is the relative standard
    deviation of the estimate.
    """
    return (
        events.filter(F.col("year").isNotNull())
        .groupBy("year")
        .agg(
            F.approx_count_distinct("link", rsd).cast("long").alias("active_members"),
            F.count(F.lit(1)).alias("events"),
        )
        .select(F.col("year").cast("int"), "active_members", "events")
    )


def counters_vs_events(members: DataFrame, events: DataFrame) -> DataFrame:
    """Profile counters next to totals of the member's events, with the gaps.

    Profile counters are what the site shows and need not equal event totals;
    gaps may be negative.
    """
    totals = events.groupBy("link").agg(
        F.count_if(F.col("event_type") == "exercise").alias("event_exercises"),
        F.count_if(F.col("event_type") == "problem").alias("event_problems"),
        F.coalesce(F.sum("points"), F.lit(0)).cast("long").alias("event_points"),
    )
    joined = members.select(
        "link",
        F.col("exercises_completed").alias("profile_exercises"),
        F.col("problems_solved").alias("profile_problems"),
        F.col("score").alias("profile_score"),
    ).join(totals, "link", "left")
    zero = F.lit(0).cast("long")
    ev_ex = F.coalesce("event_exercises", zero)
    ev_pr = F.coalesce("event_problems", zero)
    ev_pt = F.coalesce("event_points", zero)
    return joined.select(
        "link",
        F.col("profile_exercises").cast("long"),
        F.col("profile_problems").cast("long"),
        F.col("profile_score").cast("long"),
        ev_ex.cast("long").alias("event_exercises"),
        ev_pr.cast("long").alias("event_problems"),
        ev_pt.cast("long").alias("event_points"),
        (F.col("profile_exercises") - ev_ex).cast("long").alias("exercise_gap"),
        (F.col("profile_problems") - ev_pr).cast("long").alias("problem_gap"),
        (F.col("profile_score") - ev_pt).cast("long").alias("score_gap"),
    )
