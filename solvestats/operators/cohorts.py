"""Members by signup year: how soon they solve a first task and how long they
stay active.

``members`` has one row per link with ``signup_year`` (see
``members.snapshot_members``); members without one are left out.  Events are
summed per link and year before they meet the members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solvestats.config import MAX_YEAR


def _solving_years(members: DataFrame, events: DataFrame) -> DataFrame:
    """Points per member and year, from the signup year on."""
    per_year = events.groupBy("link", "year").agg(F.coalesce(F.sum("points"), F.lit(0)).alias("points"))
    return per_year.join(members.select("link", "signup_year"), "link").filter("year >= signup_year")


def first_solve_lag(members: DataFrame, events: DataFrame) -> DataFrame:
    """Per signup year, years from signup to the first solved task."""
    dated = members.filter("signup_year IS NOT NULL").select("link", "signup_year")
    first = _solving_years(dated, events).groupBy("link").agg(F.min("year").alias("first_year"))
    lag = (F.col("first_year") - F.col("signup_year")).cast("int")
    return dated.join(first, "link", "left").withColumn("lag", lag).groupBy("signup_year").agg(
        F.count(F.lit(1)).alias("members"),
        F.count("lag").alias("solvers"),
        F.min("lag").alias("min_lag"),
        F.max("lag").alias("max_lag"),
        F.avg("lag").alias("mean_lag"),
        F.median("lag").alias("median_lag"),
    )


def cohort_retention(members: DataFrame, events: DataFrame, max_year: int = MAX_YEAR) -> DataFrame:
    """Members of each signup year active in each year up to ``max_year``.

    Years in which nobody was active keep their row with zeros.
    """
    dated = members.filter(F.col("signup_year") <= max_year)
    grid = dated.groupBy("signup_year").agg(F.count(F.lit(1)).alias("members")).withColumn(
        "year", F.explode(F.sequence("signup_year", F.lit(max_year))))
    active = _solving_years(dated, events).groupBy("signup_year", "year").agg(
        F.count(F.lit(1)).alias("active_members"), F.sum("points").alias("points"))
    return (
        grid.join(active, ["signup_year", "year"], "left").na.fill(0, ["active_members", "points"])
        .select("signup_year", F.col("year").cast("int"), (F.col("year") - F.col("signup_year")).cast("int").alias("years_since_signup"),
                "members", "active_members", (100 * F.col("active_members") / F.col("members")).alias("retention_pct"),
                F.col("points").cast("long"))
    )
