"""Data-quality checks on saved member and event tables.

Each check returns a small report table; ``duplicate_link_rows`` returns the
bad rows themselves, so that a job can write them to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def duplicate_links(profiles: DataFrame) -> DataFrame:
    """Links occurring in two or more rows, with row and distinct-row counts.

    Distinct rows compare all columns with nulls equal (grouping semantics).
    Counting per full row first, then per link, avoids a distinct aggregate.
    """
    per_row = profiles.groupBy(*profiles.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy("link")
        .agg(F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .filter(F.col("rows") >= 2)
    )


def duplicate_link_rows(profiles: DataFrame) -> DataFrame:
    """Every row whose link occurs more than once (for quarantine)."""
    repeated = duplicate_links(profiles).select("link")
    return profiles.join(repeated, "link", "left_semi")


def namesake_accounts(profiles: DataFrame) -> DataFrame:
    """Names held by two or more distinct links (exact comparison)."""
    pairs = profiles.filter(F.col("name").isNotNull() & F.col("link").isNotNull()).groupBy(
        "name", "link"
    ).agg(F.count(F.lit(1)).alias("_n"))
    return (
        pairs.groupBy("name")
        .agg(F.count(F.lit(1)).alias("accounts"))
        .filter(F.col("accounts") >= 2)
    )


def events_without_member(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per event link absent from the member table: events, points, year span.

    Events are summed per link first, so the anti-join compares one row per
    link instead of every event.
    """
    per_link = events.groupBy("link").agg(
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.sum("points"), F.lit(0)).cast("long").alias("points"),
        F.min("year").cast("int").alias("first_year"),
        F.max("year").cast("int").alias("last_year"),
    )
    known = profiles.select("link").filter(F.col("link").isNotNull())
    return per_link.join(known, "link", "left_anti")


def events_before_signup(members: DataFrame, events: DataFrame) -> DataFrame:
    """Members (with a signup year) having events dated in an earlier year."""
    per_link_year = events.filter(F.col("year").isNotNull()).groupBy("link", "year").agg(
        F.count(F.lit(1)).alias("n")
    )
    dated = members.filter(F.col("signup_year").isNotNull()).select("link", "signup_year")
    return (
        dated.join(per_link_year, "link")
        .filter(F.col("year") < F.col("signup_year"))
        .groupBy("link", "signup_year")
        .agg(
            F.sum("n").cast("long").alias("early_events"),
            F.min("year").cast("int").alias("first_year"),
        )
        .select("link", F.col("signup_year").cast("int"), "early_events", "first_year")
    )


def undated_members(members: DataFrame) -> DataFrame:
    """Members without a usable signup year, counted per gender."""
    return (
        members.filter(F.col("signup_year").isNull())
        .groupBy("gender")
        .agg(F.count(F.lit(1)).alias("members"))
    )


def signup_gender_counts(members: DataFrame) -> DataFrame:
    """Members per (signup year, gender); undated members are left out."""
    return (
        members.filter(F.col("signup_year").isNotNull())
        .groupBy(F.col("signup_year").cast("int").alias("year"), "gender")
        .agg(F.count(F.lit(1)).alias("members"))
    )


def event_rule_violation(events: DataFrame) -> Column:
    """Reason an event breaks the event rules, or null when it is valid."""
    return (
        F.when(F.col("link").isNull(), "null link")
        .when(F.col("event_dt").isNull(), "null event_dt")
        .when(F.col("year").isNull() | (F.col("year") != F.year("event_dt")),
              "year differs from event_dt")
        .when(F.col("points").isNull(), "null points")
        .when(F.col("points") < 0, "negative points")
        .when(F.col("event_type").isNull() | ~F.col("event_type").isin("exercise", "problem"),
              "unknown event_type")
    )
