"""Leaderboards and podiums: who gained the most points each year.

Ranking is by summed points descending, then by the key (name by default)
ascending in code-point order, so ties always go to the smaller key.  Names
compare exactly as stored, which merges namesakes with different links; pass
``key='link'`` to keep accounts apart.

Per-group top-n uses ``row_number() <= n`` over a window; Spark turns that
into a ``WindowGroupLimit`` that keeps only n rows per group in every map task
before the shuffle, so a year with millions of names still sends at most
``n`` rows per task to the final ranking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solvestats.config import EMPTY_PLACE, MAX_YEAR
from solvestats.operators.members import attach_gender


def points_by(events: DataFrame, groups: Sequence[str], key: str = "name") -> DataFrame:
    """Summed points per (year, groups..., key); rows with a null key are ignored."""
    return (
        events.filter(F.col(key).isNotNull() & F.col("year").isNotNull())
        .groupBy("year", *groups, key)
        .agg(F.coalesce(F.sum("points"), F.lit(0)).cast("long").alias("points_gained"))
    )


def gendered_points(events: DataFrame, members: DataFrame, key: str = "name",
                    groups: Sequence[str] = ()) -> DataFrame:
    """Summed points per (year, groups..., gender, key); gender from the event's member.

    Events are summed per (link, key, year) before the join, so the join sees
    one row per member-year rather than every event.  Empty when either input
    is empty.
    """
    per_link = events.filter(F.col("year").isNotNull()).groupBy(*groups, "link", key, "year").agg(
        F.coalesce(F.sum("points"), F.lit(0)).alias("points")
    )
    with_gender = attach_gender(per_link, members.select("link", "gender"))
    summed = points_by(with_gender, [*groups, "gender"], key)
    return summed.filter(members.exists())


def top_n(points: DataFrame, n: int, groups: Sequence[str] = (), key: str = "name",
          carry: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` keys per (year, groups...) ranked 1..n without shared ranks.

    ``carry`` names extra columns of ``points`` kept on the ranked rows.
    """
    w = Window.partitionBy("year", *groups).orderBy(F.desc("points_gained"), F.asc(key))
    return (
        points.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select(F.col("year").cast("int"), *groups, key, *carry, "points_gained",
                F.col("rank").cast("int"))
    )


def leader(points: DataFrame, groups: Sequence[str] = (), key: str = "name") -> DataFrame:
    """The top key per (year, groups...) and its points.

    A grouped ``min_by`` over ``(-points, key)``: one pass with map-side
    combining, equal to rank 1 of ``top_n``.
    """
    best = F.min_by(F.struct(F.col(key), F.col("points_gained")),
                    F.struct(-F.col("points_gained"), F.col(key)))
    return points.groupBy("year", *groups).agg(best.alias("_best")).select(
        F.col("year").cast("int"), *groups,
        F.col("_best")[key].alias(key), F.col("_best.points_gained").alias("points_gained"),
    )


def top_n_by_link(events: DataFrame, n: int = 3) -> DataFrame:
    """Top accounts per year keyed by link; name is the smallest seen that year."""
    # Summed per name first: a smallest text over all events would sort them all.
    per_name = events.filter(F.col("year").isNotNull()).groupBy("year", "link", "name").agg(
        F.sum("points").alias("points"))
    per_link = per_name.groupBy("year", "link").agg(
        F.coalesce(F.sum("points"), F.lit(0)).cast("long").alias("points_gained"),
        F.min("name").alias("name"),
    )
    return top_n(per_link, n, key="link", carry=["name"]).select(
        "year", "link", "name", "points_gained", "rank"
    )


def _places(n: int) -> list[str]:
    suffix = {1: "st", 2: "nd", 3: "rd"}
    return [f"{i}{suffix.get(i, 'th')}" for i in range(1, n + 1)]


def podium(top: DataFrame, n: int, groups: Sequence[str] = ()) -> DataFrame:
    """Ranks as name columns ``1st, 2nd, ...``; an unfilled place is null."""
    return (
        top.groupBy("year", *groups)
        .pivot("rank", list(range(1, n + 1)))
        .agg(F.first("name"))
        .select("year", *groups, *[F.col(str(i)).alias(p) for i, p in enumerate(_places(n), 1)])
    )


def podium_points(top_by_gender: DataFrame, first_year, max_year: int | None = MAX_YEAR) -> DataFrame:
    """Points at ranks 1 and 2 for every (year, gender) pair of the kept rows.

    Rows within ``[first_year, max_year]`` are kept; every year present is
    paired with every gender present, and an absent place counts 0.
    """
    kept = top_by_gender
    if first_year is not None:
        kept = kept.filter(F.col("year") >= first_year)
    if max_year is not None:
        kept = kept.filter(F.col("year") <= max_year)
    # The kept rows are at most years x genders x 2: gather them once and
    # build the dense grid from the same row.
    axes = kept.agg(
        F.collect_set("year").alias("years"),
        F.collect_set("gender").alias("genders"),
        F.collect_list(F.struct("year", "gender", "rank", "points_gained")).alias("items"),
    )
    grid = axes.select(F.explode("years").alias("year"), "genders", "items").select(
        "year", F.explode("genders").alias("gender"), "items"
    )

    def at_rank(r: int):
        hit = F.filter(
            "items",
            lambda it: (it["year"] == F.col("year")) & (it["gender"] == F.col("gender"))
            & (it["rank"] == r),
        )
        return F.coalesce(F.try_element_at(hit, F.lit(1))["points_gained"], F.lit(0)).cast("long")

    return grid.select(
        F.col("year").cast("int"),
        "gender",
        at_rank(1).alias("rank1_points"),
        at_rank(2).alias("rank2_points"),
    )


def podium_side_by_side(podium_gender: DataFrame, genders: Sequence[str] = ("male", "female"),
                        empty: str = EMPTY_PLACE) -> DataFrame:
    """One row per year with each listed gender's 1st and 2nd places side by side.

    ``empty`` stands where a gender has no row that year or a place is null;
    other genders are ignored but their years still give rows.
    """
    cols = []
    for g in genders:
        for place in ("1st", "2nd"):
            picked = F.max(F.when(F.col("gender") == g, F.col(place)))
            cols.append(F.coalesce(picked, F.lit(empty)).alias(f"{g}_{place}"))
    return podium_gender.groupBy("year").agg(*cols).select(F.col("year").cast("int"), *[
        f"{g}_{p}" for g in genders for p in ("1st", "2nd")
    ])


def country_standings(members: DataFrame, events: DataFrame, countries: DataFrame) -> DataFrame:
    """Each country's place by points in each year, and its place the year before.

    An event counts for the country of its link's member; ties go to the
    smaller country_id.
    """
    per_link = events.groupBy("link", "year").agg(F.coalesce(F.sum("points"), F.lit(0)).alias("points"))
    totals = per_link.join(members.select("link", "country_id"), "link").groupBy("country_id", "year").agg(
        F.sum("points").cast("long").alias("points_gained"), F.count(F.lit(1)).alias("active_members"))
    place = F.row_number().over(Window.partitionBy("year").orderBy(F.desc("points_gained"), "country_id"))
    ranked = totals.withColumn("rank", place)
    by_year = Window.partitionBy("country_id").orderBy("year")
    before = F.when(F.lag("year").over(by_year) == F.col("year") - 1, F.lag("rank").over(by_year))
    return ranked.withColumn("previous_rank", before).join(countries, "country_id", "left").select(
        "year", "country_id", "country_name", "points_gained", "active_members", "rank", "previous_rank")
