"""Yearly metrics: per-year counts and sums, gap-free year spines, running totals.

All jobs here aggregate first and densify afterwards: events are summed per
year (or per year and segment) with map-side partial aggregation, so the
shuffle carries one row per map task and year, and every later step (spine,
running sums, reshaping) works on a table of a few dozen rows whatever the
size of the event table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solvestats.config import AS_OF_YEAR, MAX_YEAR, METRIC_COLUMNS, PER_YEAR_METRICS, RUNNING_METRICS
from solvestats.operators.members import attach_gender
from solvestats.session import cut_lineage

_ACCOUNT_METRICS = ["signups_per_year", "cumulative_accounts_eoy"]

# Optional column of pre-aggregated event tables: how many event rows a row
# stands for (see ``compact_events``).  Raw event rows count 1 each.
WEIGHT = "event_rows"


def _rows(events: DataFrame) -> Column:
    return F.col(WEIGHT) if WEIGHT in events.columns else F.lit(1).cast("long")


def _count_type(events: DataFrame, event_type: str) -> Column:
    """Number of event rows of ``event_type`` (weighted when pre-aggregated)."""
    return F.coalesce(
        F.sum(F.when(F.col("event_type") == event_type, _rows(events))), F.lit(0)
    ).cast("long")


def compact_events(events: DataFrame) -> DataFrame:
    """Events summed per (link, name, year, event_type), with their row count.

    Every yearly metric, leaderboard and running total can be computed from
    this table instead of the raw events; a report that derives many tables
    materialises it once and reads it many times.
    """
    return events.groupBy("link", "name", "year", "event_type").agg(
        F.coalesce(F.sum("points"), F.lit(0)).cast("long").alias("points"),
        F.count(F.lit(1)).alias(WEIGHT),
    )


def year_filter(df: DataFrame, first_year: int | None = None, max_year: int | None = MAX_YEAR,
                col: str = "year") -> DataFrame:
    """Inclusive year range; either bound may be None for no bound."""
    cond = F.lit(True)
    if first_year is not None:
        cond = cond & (F.col(col) >= first_year)
    if max_year is not None:
        cond = cond & (F.col(col) <= max_year)
    return df.filter(cond)


def activity_by_link_year(events: DataFrame) -> DataFrame:
    """Points, exercise and problem counts summed per (link, year).

    Summing before any join to members means the join sees one row per member
    and year, however many events a busy member has.
    """
    return (
        events.filter(F.col("year").isNotNull())
        .groupBy("link", "year")
        .agg(
            F.coalesce(F.sum("points"), F.lit(0)).cast("long").alias("points_gained"),
            _count_type(events, "exercise").alias("exercises_completed"),
            _count_type(events, "problem").alias("problems_solved"),
            F.sum(_rows(events)).cast("long").alias("events"),
        )
    )


def sum_activity(per_link_year: DataFrame, by: Sequence[str]) -> DataFrame:
    """Re-aggregate ``activity_by_link_year`` rows per (by..., year)."""
    return per_link_year.groupBy(*by, "year").agg(
        F.sum("points_gained").cast("long").alias("points_gained"),
        F.sum("exercises_completed").cast("long").alias("exercises_completed"),
        F.sum("problems_solved").cast("long").alias("problems_solved"),
        F.sum("events").cast("long").alias("events"),
    )


def activity_per_year(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Points gained and exercises and problems solved per year.

    Every row counts, repeated rows and events of unknown members included;
    zero-point events count as solves.
    """
    return (
        events.filter(F.col("year").isNotNull())
        .groupBy(*by, "year")
        .agg(
            F.coalesce(F.sum("points"), F.lit(0)).cast("long").alias("points_gained"),
            _count_type(events, "exercise").alias("exercises_completed"),
            _count_type(events, "problem").alias("problems_solved"),
        )
    )


def signups_per_year(members: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Members per signup year; members without a signup year are ignored."""
    return (
        members.filter(F.col("signup_year").isNotNull())
        .groupBy(*by, F.col("signup_year").alias("year"))
        .agg(F.count(F.lit(1)).alias("signups"))
    )


def _running(col: str, by: Sequence[str]) -> Column:
    w = (
        Window.partitionBy(*by)
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(col).over(w)


def yearly_metrics(
    members: DataFrame,
    events: DataFrame | None,
    as_of_year: int = AS_OF_YEAR,
    by: Sequence[str] = (),
    activity: DataFrame | None = None,
) -> DataFrame:
    """One gap-free row per year (per ``by`` group) with the eight metrics.

    ``members`` has one row per link with ``signup_year`` (nullable);
    ``events`` has ``year``, ``points`` and ``event_type``.  Years run from
    ``least(min signup year or as_of_year, min event year)`` to
    ``greatest(as_of_year, max signup year, max event year)``.  Every event
    counts, whether or not its member is known or dated.  A group with no
    members has no rows.  ``activity`` may replace ``events`` with totals
    already summed per (by..., year), as ``activity_per_year`` returns them.
    """
    by = list(by)
    signups = members.groupBy(*by, F.col("signup_year").alias("year")).agg(
        F.count(F.lit(1)).alias("signups")
    )
    acts = activity if activity is not None else activity_per_year(events, by)
    zero = F.lit(0).cast("long")
    facts = signups.select(
        *by,
        "year",
        "signups",
        zero.alias("points_gained"),
        zero.alias("exercises_completed"),
        zero.alias("problems_solved"),
        F.lit(True).alias("is_member"),
    ).unionByName(
        acts.select(
            *by,
            "year",
            zero.alias("signups"),
            "points_gained",
            "exercises_completed",
            "problems_solved",
            F.lit(False).alias("is_member"),
        )
    )
    # One small table per (group, year), aggregated once; the spine and the
    # values are both taken from it, so the inputs are scanned only once.
    year = F.col("year")
    per_year = facts.groupBy(*by, "year").agg(
        F.sum("signups").alias("s"),
        F.sum("points_gained").alias("p"),
        F.sum("exercises_completed").alias("ex"),
        F.sum("problems_solved").alias("pr"),
        F.max(~F.col("is_member")).alias("has_events"),
    )
    member_year = F.when(year.isNotNull() & (F.col("s") > 0), year)
    event_year = F.when(F.col("has_events"), year)
    # A group's year rows are bounded by the calendar span of the data, not
    # by its volume, so gathering them into one array per group is safe.
    groups = (
        per_year.groupBy(*by)
        .agg(
            F.sum("s").alias("n_members"),
            F.min(member_year).alias("s_lo"),
            F.max(member_year).alias("s_hi"),
            F.min(event_year).alias("e_lo"),
            F.max(event_year).alias("e_hi"),
            F.collect_list(
                F.when(year.isNotNull(), F.struct("year", "s", "p", "ex", "pr"))
            ).alias("items"),
        )
        .filter(F.col("n_members") > 0)
    )
    spine = groups.select(
        *by,
        "items",
        F.explode(
            F.sequence(
                F.least(F.coalesce("s_lo", F.lit(as_of_year)), "e_lo"),
                F.greatest(F.lit(as_of_year), "s_hi", "e_hi"),
            )
        ).alias("year"),
    )
    hit = F.try_element_at(F.filter("items", lambda it: it["year"] == F.col("year")), F.lit(1))
    zero = F.lit(0).cast("long")
    dense = spine.select(
        *by,
        "year",
        F.coalesce(hit["s"], zero).alias("signups_per_year"),
        F.coalesce(hit["p"], zero).alias("points_gained_per_year"),
        F.coalesce(hit["ex"], zero).alias("exercises_completed_per_year"),
        F.coalesce(hit["pr"], zero).alias("problems_solved_per_year"),
    )
    return dense.select(
        *by,
        F.col("year").cast("int").alias("year"),
        F.col("signups_per_year").cast("long").alias("signups_per_year"),
        _running("signups_per_year", by).cast("long").alias("cumulative_accounts_eoy"),
        F.col("points_gained_per_year").cast("long").alias("points_gained_per_year"),
        _running("points_gained_per_year", by).cast("long").alias("cumulative_points_eoy"),
        F.col("exercises_completed_per_year").cast("long").alias("exercises_completed_per_year"),
        _running("exercises_completed_per_year", by).cast("long").alias("cumulative_exercises_eoy"),
        F.col("problems_solved_per_year").cast("long").alias("problems_solved_per_year"),
        _running("problems_solved_per_year", by).cast("long").alias("cumulative_problems_eoy"),
    )


def yearly_metrics_by_gender(
    members: DataFrame,
    events: DataFrame,
    keep_unknown: bool = False,
    unknown: str = "unknown",
    by: Sequence[str] = (),
) -> DataFrame:
    """The yearly metrics in long form ``(year, gender, metric, value)``.

    Genders are those of dated members (plus ``unknown`` when
    ``keep_unknown``).  Years run without gaps over dated signup years and
    event years.  Each event takes its link's dated member's gender, else
    ``unknown``; by default events whose gender is not listed are dropped, so
    the result may sum to less than ``yearly_metrics``; with ``keep_unknown``
    every event counts.  Without any event only the two account metrics appear.
    With ``by``, columns of both inputs, each group is treated on its own.
    """
    by = list(by)
    dated = members.filter(F.col("signup_year").isNotNull())
    signups = dated.groupBy(*by, F.col("signup_year").alias("year"), "gender").agg(
        F.count(F.lit(1)).alias("signups")
    )
    # Sum per (link, year) before the join: the join then sees at most one row
    # per member and year, however many events a busy member has.
    per_link = events.filter(F.col("year").isNotNull()).groupBy(*by, "link", "year").agg(
        F.coalesce(F.sum("points"), F.lit(0)).alias("points"),
        _count_type(events, "exercise").alias("exercises"),
        _count_type(events, "problem").alias("problems"),
    )
    per_gender = (
        attach_gender(per_link, dated.select("link", "gender"), default=unknown)
        .groupBy(*by, "year", "gender")
        .agg(
            F.sum("points").alias("points"),
            F.sum("exercises").alias("exercises"),
            F.sum("problems").alias("problems"),
        )
    )
    zero = F.lit(0).cast("long")
    facts = signups.select(
        *by, "year", "gender", F.col("signups").cast("long").alias("n"),
        zero.alias("p"), zero.alias("ex"), zero.alias("pr"), F.lit(True).alias("is_member"),
    ).unionByName(
        per_gender.select(
            *by, "year", "gender", zero.alias("n"),
            F.col("points").cast("long").alias("p"),
            F.col("exercises").cast("long").alias("ex"),
            F.col("problems").cast("long").alias("pr"),
            F.lit(False).alias("is_member"),
        )
    )
    cells = facts.groupBy(*by, "year", "gender").agg(
        F.sum("n").alias("n"), F.sum("p").alias("p"), F.sum("ex").alias("ex"),
        F.sum("pr").alias("pr"),
        F.max("is_member").alias("has_members"),
        F.max(~F.col("is_member")).alias("has_events"),
    )
    # A group's cells are at most years x genders, so one row can gather them;
    # the spine, the gender list and the values then come from a single
    # aggregation of the inputs.
    whole = cells.groupBy(*by).agg(
        F.collect_set(F.when(F.col("has_members"), F.col("gender"))).alias("genders"),
        F.min("year").alias("lo"),
        F.max("year").alias("hi"),
        F.count_if(F.col("has_members")).alias("n_member_keys"),
        F.count_if(F.col("has_events")).alias("n_event_keys"),
        F.collect_list(F.struct("year", "gender", "n", "p", "ex", "pr")).alias("items"),
    )
    if keep_unknown:
        whole = whole.filter((F.col("n_member_keys") > 0) | (F.col("n_event_keys") > 0))
        whole = whole.withColumn("genders", F.array_union("genders", F.array(F.lit(unknown))))
    else:
        whole = whole.filter(F.col("n_member_keys") > 0)
    grid = whole.select(
        *by,
        F.explode(F.sequence("lo", "hi")).alias("year"),
        "genders",
        "items",
        (F.col("n_event_keys") > 0).alias("has_events"),
    ).select(*by, "year", F.explode("genders").alias("gender"), "items", "has_events")
    hit = F.try_element_at(
        F.filter("items", lambda it: (it["year"] == F.col("year")) & (it["gender"] == F.col("gender"))),
        F.lit(1),
    )
    dense = grid.select(
        *by, "year", "gender", "has_events",
        F.coalesce(hit["n"], zero).alias("signups"),
        F.coalesce(hit["p"], zero).alias("points"),
        F.coalesce(hit["ex"], zero).alias("exercises"),
        F.coalesce(hit["pr"], zero).alias("problems"),
    )
    own = [*by, "gender"]
    wide = dense.select(
        *by,
        "year",
        "gender",
        "has_events",
        F.col("signups").cast("long").alias("signups_per_year"),
        _running("signups", own).cast("long").alias("cumulative_accounts_eoy"),
        F.col("points").cast("long").alias("points_gained_per_year"),
        _running("points", own).cast("long").alias("cumulative_points_eoy"),
        F.col("exercises").cast("long").alias("exercises_completed_per_year"),
        _running("exercises", own).cast("long").alias("cumulative_exercises_eoy"),
        F.col("problems").cast("long").alias("problems_solved_per_year"),
        _running("problems", own).cast("long").alias("cumulative_problems_eoy"),
    )
    long = wide.unpivot([*by, "year", "gender", "has_events"], METRIC_COLUMNS, "metric", "value")
    return long.filter(F.col("has_events") | F.col("metric").isin(_ACCOUNT_METRICS)).select(
        *by, F.col("year").cast("int"), "gender", "metric", F.col("value").cast("long")
    )


LEVELS = {"all": [], "country": ["country_id"], "gender": ["gender"], "country_gender": ["country_id", "gender"]}


def metrics_by_level(members: DataFrame, events: DataFrame, as_of_year: int = AS_OF_YEAR,
                     unknown: str = "unknown") -> DataFrame:
    """The yearly metrics overall, by country, by gender and by both.

    ``members`` has one row per link with ``country_id``, ``gender`` and
    ``signup_year``.  Events take country and gender from their link's member;
    those without one have no country.  Undated members and events without a
    member have the gender ``unknown``.  All groups have the years of the
    overall series, so every level adds up to the same totals.
    """
    placed = members.select("link", "country_id", "signup_year", F.when(F.col("signup_year").isNotNull(), F.col("gender"))
                            .otherwise(unknown).alias("gender"))
    acts = sum_activity(
        activity_by_link_year(events).join(placed.drop("signup_year"), "link", "left")
        .withColumn("gender", F.coalesce("gender", F.lit(unknown))), ["country_id", "gender"])
    sums = ["signups", "points_gained", "exercises_completed", "problems_solved"]
    signups = placed.groupBy("country_id", "gender", F.col("signup_year").alias("year")).agg(F.count(F.lit(1)).alias("signups"))
    # From here on there is one row per country, gender and year at most.
    facts = cut_lineage(signups.unionByName(acts.drop("events"), allowMissingColumns=True), "metric_facts")
    series = yearly_metrics(members.select("signup_year"), None, as_of_year, activity=activity_totals(facts)).select("year")

    levels = F.array(*[F.struct(F.lit(level).alias("level"), *[
        (F.col(c) if c in by else F.lit(None).cast(facts.schema[c].dataType)).alias(c) for c in ("country_id", "gender")
    ]) for level, by in LEVELS.items()])
    each = facts.select(F.explode(levels).alias("group"), "year", *sums).select("group.*", "year", *sums)
    group = ["level", "country_id", "gender"]
    grid = each.select(*group).distinct().crossJoin(F.broadcast(series))
    zeros = grid.select("*", *[F.lit(0).cast("long").alias(c) for c in sums])
    dense = each.filter("year IS NOT NULL").unionByName(zeros).groupBy(*group, "year").agg(*[F.sum(c).alias(c) for c in sums])
    named = zip(sums, PER_YEAR_METRICS, RUNNING_METRICS)
    return dense.select(*group, F.col("year").cast("int"), *[
        c for own, per_year, running in named
        for c in (F.col(own).cast("long").alias(per_year), _running(own, group).cast("long").alias(running))])


def activity_totals(facts: DataFrame) -> DataFrame:
    """Activity per year of rows that may also stand for signups."""
    return facts.filter("points_gained IS NOT NULL").groupBy("year").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("points_gained", "exercises_completed", "problems_solved")])


def yearly_metrics_range(yearly: DataFrame, first_year: int | None = 2018,
                         max_year: int | None = MAX_YEAR) -> DataFrame:
    """Yearly metrics limited to a report's years; running totals keep earlier years.

    The filter is applied after the running sums, so cumulative columns still
    include the years before ``first_year``.
    """
    return year_filter(yearly, first_year, max_year)


def gender_share(by_gender: DataFrame, year: int = MAX_YEAR,
                 metrics: Sequence[str] = tuple(RUNNING_METRICS),
                 genders: Sequence[str] = ("male", "female")) -> DataFrame:
    """Percent of each metric's ``year`` value held by each listed gender.

    Values of 0 or less and other genders (``unknown`` included) are left out
    of both the rows and the total.  Shares are unrounded.
    """
    kept = by_gender.filter(
        (F.col("year") == year)
        & F.col("metric").isin(list(metrics))
        & F.col("gender").isin(list(genders))
        & (F.col("value") > 0)
    )
    total = F.sum("value").over(Window.partitionBy("metric"))
    return kept.select(
        "metric",
        "gender",
        F.col("value").cast("long").alias("value"),
        (F.lit(100.0) * F.col("value") / total).cast("double").alias("share_pct"),
    )


def metric_series_by_gender(by_gender: DataFrame, first_year: Column | int | None,
                            max_year: int | None = MAX_YEAR,
                            metrics: Sequence[str] | None = None) -> DataFrame:
    """Per metric, a dense year x gender grid of values for grouped bars.

    Rows of the metric within ``[first_year, max_year]`` are kept; every
    gender and every year among them appears, missing pairs as 0.
    """
    kept = by_gender
    if metrics is not None:
        kept = kept.filter(F.col("metric").isin(list(metrics)))
    if first_year is not None:
        lo = first_year if isinstance(first_year, Column) else F.lit(first_year)
        kept = kept.filter(F.col("year") >= lo)
    if max_year is not None:
        kept = kept.filter(F.col("year") <= max_year)
    # Per metric the kept rows are at most years x genders: gather them once
    # and build the dense grid from the same row.
    axes = kept.groupBy("metric").agg(
        F.collect_set("year").alias("years"),
        F.collect_set("gender").alias("genders"),
        F.collect_list(F.struct("year", "gender", "value")).alias("items"),
    )
    grid = axes.select("metric", F.explode("years").alias("year"), "genders", "items").select(
        "metric", "year", F.explode("genders").alias("gender"), "items"
    )
    hit = F.try_element_at(
        F.filter("items", lambda it: (it["year"] == F.col("year")) & (it["gender"] == F.col("gender"))),
        F.lit(1),
    )
    return grid.select(
        "metric",
        F.col("year").cast("int"),
        "gender",
        F.coalesce(hit["value"], F.lit(0)).cast("long").alias("value"),
    )


def yearly_metric_series(yearly: DataFrame, first_year: Column | int | None,
                         max_year: int | None = MAX_YEAR) -> DataFrame:
    """The yearly metrics as ``(metric, year, value)`` rows within a year range.

    This is the data of single-series bar charts of one metric per year;
    running totals keep the years before ``first_year``.
    """
    kept = yearly
    if first_year is not None:
        lo = first_year if isinstance(first_year, Column) else F.lit(first_year)
        kept = kept.filter(F.col("year") >= lo)
    if max_year is not None:
        kept = kept.filter(F.col("year") <= max_year)
    return kept.unpivot(["year"], METRIC_COLUMNS, "metric", "value").select(
        "metric", F.col("year").cast("int"), F.col("value").cast("long")
    )


def first_report_year(members: DataFrame, events: DataFrame, as_of_year: int = AS_OF_YEAR) -> Column:
    """First year of ``yearly_metrics(members, events, as_of_year)`` as a scalar.

    ``least(min signup year or as_of_year, min event year)`` when there are
    members, else null: two small aggregates (the event side reads only the
    ``year`` column) instead of building the series.
    """
    m = members.agg(F.struct(F.count(F.lit(1)).alias("n"), F.min("signup_year").alias("lo"))).scalar()
    e = events.agg(F.min("year")).scalar()
    return F.when(m["n"] > 0, F.least(F.coalesce(m["lo"], F.lit(as_of_year)), e))


def first_year_of(yearly: DataFrame) -> Column:
    """First year of a yearly series as a scalar subquery (null when empty)."""
    return yearly.agg(F.min("year")).scalar()
