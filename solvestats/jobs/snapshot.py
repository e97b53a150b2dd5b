"""Queries over a saved report snapshot (``profile_snapshot``, ``event_snapshot``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvestats.config import AS_OF_YEAR, MAX_YEAR
from solvestats.operators import accounts, cohorts, distribution, leaderboards, metrics, namesakes, quality
from solvestats.operators.members import attach_gender as _attach_gender
from solvestats.operators.members import snapshot_members, with_signup_year as _with_year
from solvestats.plans import summaries
from solvestats.session import cut_lineage, new_run_dir
from solvestats.sources.snapshot import load_members, validated_events
from solvestats.sources.tables import read_table

# Report settings: running totals extend to AS_OF_YEAR, charts stop at
# MAX_YEAR, and the year-range view starts at RANGE_FIRST_YEAR.
RANGE_FIRST_YEAR = 2018


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "profile_snapshot")


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_snapshot")


def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot_members(_profiles(spark, data_dir))


# ---- typed reads and checks -------------------------------------------------


def load_members_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_members(spark, data_dir)


def validate_event_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return validated_events(spark, data_dir, new_run_dir(spark, "event_quarantine"))


def with_signup_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with_year(_profiles(spark, data_dir)).select("link", "signup_date", "signup_year")


def duplicate_profile_links(spark: SparkSession, data_dir: str) -> DataFrame:
    profiles = _profiles(spark, data_dir)
    target = new_run_dir(spark, "member_quarantine")
    quality.duplicate_link_rows(profiles).write.mode("overwrite").parquet(target)
    return quality.duplicate_links(profiles)


def namesake_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.namesake_accounts(_profiles(spark, data_dir))


def events_without_member(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.events_without_member(_events(spark, data_dir), _profiles(spark, data_dir))


def events_before_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.events_before_signup(_members(spark, data_dir), _events(spark, data_dir))


def undated_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.undated_members(_members(spark, data_dir))


def signup_gender_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.signup_gender_counts(_members(spark, data_dir))


def attach_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return _attach_gender(_events(spark, data_dir), _members(spark, data_dir))


def counters_vs_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.counters_vs_events(_members(spark, data_dir), _events(spark, data_dir))


# ---- per-account activity ---------------------------------------------------


def member_yearly_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.member_yearly_points(_events(spark, data_dir))


def member_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.member_activity_summary(_events(spark, data_dir))


def active_members_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.active_members_per_year(_events(spark, data_dir))


def approx_active_members_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.approx_active_members_per_year(_events(spark, data_dir))


# ---- yearly metrics ---------------------------------------------------------


def signups_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.signups_per_year(_members(spark, data_dir)).select(
        F.col("year").cast("int"), "signups"
    )


def activity_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.activity_per_year(_events(spark, data_dir)).select(
        F.col("year").cast("int"), "points_gained", "exercises_completed", "problems_solved"
    )


def yearly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: one gap-free row per year with the eight yearly metrics."""
    return metrics.yearly_metrics(_members(spark, data_dir), _events(spark, data_dir), AS_OF_YEAR)


def yearly_metrics_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.yearly_metrics_range(
        yearly_metrics(spark, data_dir), RANGE_FIRST_YEAR, MAX_YEAR
    )


def yearly_metrics_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.yearly_metrics_by_gender(_members(spark, data_dir), _events(spark, data_dir))


def yearly_metrics_by_gender_with_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.yearly_metrics_by_gender(
        _members(spark, data_dir), _events(spark, data_dir), keep_unknown=True
    )


def gender_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.gender_share(yearly_metrics_by_gender(spark, data_dir), year=MAX_YEAR)


def _first_year(spark: SparkSession, data_dir: str):
    return metrics.first_report_year(_members(spark, data_dir), _events(spark, data_dir), AS_OF_YEAR)


def metric_series_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    first = _first_year(spark, data_dir)
    return metrics.metric_series_by_gender(
        yearly_metrics_by_gender(spark, data_dir), first, MAX_YEAR
    )


def yearly_metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each yearly metric as a per-year series from the report's first year to
    the last complete year, for single-series bar charts."""
    yearly = yearly_metrics(spark, data_dir)
    return metrics.yearly_metric_series(yearly, metrics.first_year_of(yearly), MAX_YEAR)


def _country_activity(members: DataFrame, events: DataFrame) -> DataFrame:
    """Activity per (country_id, year) of events whose link is a member."""
    per_link_year = metrics.activity_by_link_year(events)
    with_country = per_link_year.join(members.select("link", "country_id"), "link")
    return metrics.sum_activity(with_country, ["country_id"])


def yearly_metrics_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    members = _members(spark, data_dir)
    yearly = metrics.yearly_metrics(
        members, None, AS_OF_YEAR, by=["country_id"],
        activity=_country_activity(members, _events(spark, data_dir)),
    )
    countries = read_table(spark, data_dir, "countries")
    return yearly.join(countries, "country_id", "left").select(
        "country_id", "country_name", *[c for c in yearly.columns if c != "country_id"]
    )


def report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: first year of the yearly series, members, dated members, events.

    The first year of the yearly series is ``least(min signup year or
    as_of_year, min event year)`` when there are members, so it is read from
    one aggregate per table instead of building the series.
    """
    profiles = _with_year(_profiles(spark, data_dir))
    events = _events(spark, data_dir)
    member_stats = profiles.agg(
        F.struct(
            F.count_distinct("link").alias("members"),
            F.count_distinct(F.when(F.col("signup_year").isNotNull(), F.col("link")))
            .alias("dated"),
        )
    ).scalar()
    first = _first_year(spark, data_dir)
    return spark.range(1).select(
        first.cast("int").alias("first_year"),
        member_stats["members"].cast("long").alias("members"),
        member_stats["dated"].cast("long").alias("dated_members"),
        events.agg(F.count(F.lit(1))).scalar().cast("long").alias("events"),
    )


def report_summary_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    members = _members(spark, data_dir)
    activity = _country_activity(members, _events(spark, data_dir))
    yearly = metrics.yearly_metrics(members, None, AS_OF_YEAR, by=["country_id"], activity=activity)
    firsts = yearly.groupBy("country_id").agg(F.min("year").cast("int").alias("first_year"))
    events = activity.groupBy("country_id").agg(F.sum("events").cast("long").alias("events"))
    counts = members.groupBy("country_id").agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(F.col("signup_year").isNotNull()).alias("dated_members"),
    )
    countries = read_table(spark, data_dir, "countries")
    return (
        counts.join(countries, "country_id", "left")
        .join(events, "country_id", "left")
        .join(firsts, "country_id", "left")
        .select(
            "country_id", "country_name", "members", "dated_members",
            F.coalesce("events", F.lit(0)).cast("long").alias("events"), "first_year",
        )
    )


# ---- leaderboards -----------------------------------------------------------


def leader_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaderboards.leader(leaderboards.points_by(_events(spark, data_dir), []))


def leader_by_year_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    points = leaderboards.gendered_points(_events(spark, data_dir), _members(spark, data_dir))
    return leaderboards.leader(points, ["gender"])


def top_n_by_year(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    return leaderboards.top_n(leaderboards.points_by(_events(spark, data_dir), []), n)


def top_n_by_year_gender(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    points = leaderboards.gendered_points(_events(spark, data_dir), _members(spark, data_dir))
    return leaderboards.top_n(points, n, ["gender"])


def top_n_by_year_by_link(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaderboards.top_n_by_link(_events(spark, data_dir), 3)


def top_n_by_year_country(spark: SparkSession, data_dir: str) -> DataFrame:
    members = _members(spark, data_dir)
    events = _events(spark, data_dir)
    per_link = events.filter(F.col("year").isNotNull()).groupBy("link", "name", "year").agg(
        F.coalesce(F.sum("points"), F.lit(0)).alias("points")
    )
    with_country = per_link.join(members.select("link", "country_id"), "link")
    points = leaderboards.points_by(with_country, ["country_id"])
    ranked = leaderboards.top_n(points, 3, ["country_id"])
    return ranked.select("country_id", "year", "name", "points_gained", "rank")


def podium(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaderboards.podium(top_n_by_year(spark, data_dir, 3), 3)


def podium_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaderboards.podium(top_n_by_year_gender(spark, data_dir, 2), 2, ["gender"])


def podium_points(spark: SparkSession, data_dir: str) -> DataFrame:
    first = _first_year(spark, data_dir)
    return leaderboards.podium_points(top_n_by_year_gender(spark, data_dir, 2), first, MAX_YEAR)


def podium_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaderboards.podium_side_by_side(podium_by_gender(spark, data_dir))


# ---- per-member running points ----------------------------------------------


def member_cumulative_points(spark: SparkSession, data_dir: str) -> DataFrame:
    profiles = _with_year(_profiles(spark, data_dir))
    return distribution.member_cumulative_points(profiles, _events(spark, data_dir),
                                                 max_year=MAX_YEAR)


def points_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    # Whiskers need the quartiles first, so the member-year values are read
    # twice; they are materialised once instead of recomputed from events.
    cum = cut_lineage(member_cumulative_points(spark, data_dir))
    return distribution.points_distribution(cum)


def approx_points_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.approx_points_distribution(member_cumulative_points(spark, data_dir))


def points_distribution_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of members' running points per gender and year."""
    cum = member_cumulative_points(spark, data_dir)
    genders = _members(spark, data_dir).select("link", "gender")
    return distribution.points_distribution(cut_lineage(cum.join(genders, "link")), by=["gender"])


def member_points_by_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    cum = member_cumulative_points(spark, data_dir)
    countries = _members(spark, data_dir).select("link", "country_id")
    return distribution.points_distribution(
        cum.join(countries, "link"), by=["country_id"], whiskers=False
    )


# ---- signup cohorts and countries --------------------------------------------


def member_first_solve_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.first_solve_lag(_members(spark, data_dir), _events(spark, data_dir))


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_retention(_members(spark, data_dir), _events(spark, data_dir))


def country_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaderboards.country_standings(
        _members(spark, data_dir), _events(spark, data_dir), read_table(spark, data_dir, "countries"))


# ---- levels, stored summaries and similar names --------------------------------


def metrics_by_country_and_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly metrics overall, by country, by gender and by both, in one table."""
    return metrics.metrics_by_level(_members(spark, data_dir), _events(spark, data_dir), AS_OF_YEAR)


def daily_points_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per member and active day, by month, by year and overall."""
    table = summaries.daily_points_table(new_run_dir(spark, "daily_points"))
    summaries.summarise_days(_events(spark, data_dir), table, 0)
    return summaries.points_by_period(table.read(spark))


def active_members_trailing_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members active in each month and in the twelve months ending with it."""
    table = summaries.monthly_members_table(new_run_dir(spark, "monthly_members"))
    summaries.summarise_months(_events(spark, data_dir), table, 0)
    return summaries.trailing_year(table.read(spark))


def likely_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names kept apart by accents, capitals, spaces or one typing error."""
    return namesakes.likely_namesakes(_profiles(spark, data_dir))
