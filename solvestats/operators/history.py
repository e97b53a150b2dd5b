"""Profiles over time: versions of each member's profile, and events with the
profile as it was when they happened."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE_VALUES = ["name", "score", "exercises_completed", "problems_solved", "signup_date", "gender"]


def profile_versions(profiles: DataFrame) -> DataFrame:
    """Neighbouring fetches of a profile that show the same values, as one version.

    ``profiles`` has one row per fetch: ``link``, ``fetched_at`` and the profile's values.
    Versions count from 1 by time.  A version holds from its first fetch
    (``valid_from``) until that of the next one (``valid_to``, null for the
    last).  Values that change and later change back start a new version.
    """
    by_time = Window.partitionBy("link").orderBy("fetched_at")
    values = F.struct(*PROFILE_VALUES)
    changed = ~F.lag(values).over(by_time).eqNullSafe(values)
    numbered = profiles.withColumn("changed", changed.cast("int")).withColumn("version", F.sum("changed").over(by_time).cast("int"))
    versions = numbered.groupBy("link", "version", *PROFILE_VALUES).agg(
        F.min("fetched_at").alias("valid_from"), F.count(F.lit(1)).alias("fetches"))
    following = F.lead("valid_from").over(Window.partitionBy("link").orderBy("version"))
    return versions.select("link", "version", *PROFILE_VALUES, "valid_from", following.alias("valid_to"), "fetches")


def with_profile_then(events: DataFrame, versions: DataFrame, columns: list[str]) -> DataFrame:
    """Every event with the ``columns`` of its member's profile at the end of its day.

    Events from before a member's first version take that one, with
    ``known_then`` false.  A member's versions are gathered into one row before
    the join (there are at most as many as crawls), so each event meets one
    row, and Spark can split a busy member's events between tasks.
    """
    history = versions.groupBy("link").agg(
        F.array_sort(F.collect_list(F.struct("valid_from", "version", *columns))).alias("history"))
    midnight = F.date_add("event_date", 1).cast("timestamp_ntz")
    held = F.try_element_at(F.filter("history", lambda v: v["valid_from"] < midnight), F.lit(-1))
    rows = events.join(history, "link", "left").withColumn("held", held)
    then = F.coalesce("held", F.try_element_at("history", F.lit(1)))
    return rows.withColumn("then", then).select(
        *events.columns, "then.version", *[f"then.{c}" for c in columns], F.col("held").isNotNull().alias("known_then"))
