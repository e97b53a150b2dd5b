"""Members: one row per link, signup years, and attaching members to events.

``link`` is the only member key, and nothing upstream enforces its
uniqueness, so every analytic job first reduces a member table to one row per
link with a fixed, order-independent rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solvestats.functions import signup_year_from_string


def pick_per_key(df: DataFrame, key: list[str], order: list) -> DataFrame:
    """Keep, per ``key``, the row that sorts first by ``order`` (all columns kept).

    ``order`` is a list of ascending Columns; callers encode descending and
    nulls-last themselves.  This is a grouped ``min_by`` over a struct, so Spark
    combines map-side before the shuffle and a key repeated in a third of the
    rows still collapses to one row per map task.
    """
    cols = df.columns
    packed = F.struct(*[F.col(c) for c in cols])
    rank = F.struct(*order)
    return (
        df.groupBy(*key)
        .agg(F.min_by(packed, rank).alias("_row"))
        .select(*[F.col("_row")[c].alias(c) for c in cols])
    )


def pick_latest(df: DataFrame, key: list[str], order: list) -> DataFrame:
    """Keep, per ``key``, the row that sorts last by ``order`` (grouped ``max_by``)."""
    cols = df.columns
    packed = F.struct(*[F.col(c) for c in cols])
    return (
        df.groupBy(*key)
        .agg(F.max_by(packed, F.struct(*order)).alias("_row"))
        .select(*[F.col("_row")[c].alias(c) for c in cols])
    )


def one_member_per_link(profiles: DataFrame) -> DataFrame:
    """Saved member rows reduced to one per link.

    Where a link's rows differ, the greatest score wins, then the smallest
    name, then the smallest signup date text (nulls last), country and gender.
    """
    return pick_per_key(
        profiles,
        ["link"],
        [
            F.col("score").isNull(),
            -F.col("score"),
            F.col("name").isNull(),
            F.col("name"),
            F.col("signup_date").isNull(),
            F.col("signup_date"),
            *[F.col(c) for c in ("country_id", "gender") if c in profiles.columns],
        ],
    )


def with_signup_year(profiles: DataFrame, source: str = "signup_date") -> DataFrame:
    """Add ``signup_year`` read from a saved ``MM/DD/YYYY`` text column."""
    return profiles.withColumn("signup_year", signup_year_from_string(F.col(source)))


def with_signup_year_from_date(members: DataFrame) -> DataFrame:
    """Add ``signup_year`` from a typed ``signup_date`` DATE column."""
    return members.withColumn("signup_year", F.year("signup_date"))


def snapshot_members(profiles: DataFrame) -> DataFrame:
    """One member per link of a saved member table, with ``signup_year``."""
    return with_signup_year(one_member_per_link(profiles))


def attach_gender(events: DataFrame, members: DataFrame, default: str = "unknown") -> DataFrame:
    """Every event with the gender of its link's member, ``default`` if none.

    ``members`` must hold one row per link (see ``one_member_per_link``), so the
    left join keeps the event count.  The member side is a projection of two
    columns; Spark chooses broadcast or sort-merge from its measured size.
    """
    genders = members.select("link", F.col("gender").alias("_member_gender"))
    return (
        events.join(genders, "link", "left")
        .withColumn("gender", F.coalesce("_member_gender", F.lit(default)))
        .drop("_member_gender")
        .select(*events.columns, "gender")
    )
