"""Composed reports: the full report from stored pages, the derived report from
a saved snapshot, snapshot writing and CSV export.

A report is a set of named DataFrames.  Building one from pages parses every
profile page once; the parse, the members and the events are checkpointed
because every table of the report reads them.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from solvestats.config import AS_OF_YEAR, DEFAULT_SITE, MAX_YEAR, SiteConfig
from solvestats.operators import distribution, extract, leaderboards, metrics
from solvestats.operators.members import (
    one_member_per_link,
    with_signup_year,
    with_signup_year_from_date,
)
from solvestats.session import cut_lineage, path_join
from solvestats.sources.pages import current_pages
from solvestats import schemas
from solvestats.sources.snapshot import read_tables, write_tables

MANIFEST = StructType(
    [
        StructField("table", StringType()),
        StructField("rows", LongType()),
        StructField("path", StringType()),
    ]
)


@dataclass
class Report:
    """Named tables of a report; ``None`` marks a table the report lacks."""

    tables: dict[str, DataFrame | None] = field(default_factory=dict)

    def present(self) -> dict[str, DataFrame]:
        return {k: v for k, v in self.tables.items() if v is not None}

    def get(self, name: str) -> DataFrame | None:
        return self.tables.get(name)


def manifest(spark: SparkSession, tables: dict[str, DataFrame], paths: dict[str, str] | None = None
             ) -> DataFrame:
    """One row per table: its name, row count and (when written) its path."""
    rows = [(name, int(df.count()), (paths or {}).get(name)) for name, df in tables.items()]
    return spark.createDataFrame(rows, MANIFEST)


# ---- from stored pages -------------------------------------------------------------


def build_report_from_pages(site_pages: DataFrame, country_id: int | None = None,
                            as_of_year: int = AS_OF_YEAR,
                            site: SiteConfig = DEFAULT_SITE) -> Report:
    """Members, activity, yearly metrics (overall and by gender), leaders and
    podiums, from stored page fetches.

    ``country_id`` restricts the report to one country's listing; None covers
    every country found.  With no members, every table is empty.
    """
    current = current_pages(site_pages, extract.parse_parallelism(site_pages.sparkSession))
    listing = cut_lineage(extract.parse_all_listings(current, site), "listing_parse")
    sizes = extract.sizes_from_parsed(listing, site)
    if country_id is not None:
        sizes = sizes.filter(F.col("country_id") == country_id)
    urls = extract.listing_urls(sizes, site)
    roster = extract.roster_from_parsed(listing, urls, site)
    parsed = cut_lineage(extract.extract_profiles(*extract.roster_pages(roster, site_pages), site))
    members = cut_lineage(
        with_signup_year_from_date(
            extract.members_from_parsed(parsed, site, F.col("roster_name"))
        )
    )
    activity = cut_lineage(extract.activity_from_parsed(parsed))

    yearly = metrics.yearly_metrics(members, activity, as_of_year)
    by_gender = metrics.yearly_metrics_by_gender(members, activity)
    name_points = leaderboards.points_by(activity, [])
    gender_points = leaderboards.gendered_points(activity, members)
    top3 = leaderboards.top_n(name_points, 3)
    top2 = leaderboards.top_n(gender_points, 2, ["gender"])
    spark = site_pages.sparkSession
    summary = spark.range(1).select(
        metrics.first_year_of(yearly).cast("int").alias("first_year"),
        sizes.agg(F.sum("country_count")).scalar().cast("long").alias("country_count"),
        sizes.agg(F.sum("num_pages")).scalar().cast("long").alias("num_pages"),
        members.agg(F.count(F.lit(1))).scalar().alias("members"),
        activity.agg(F.count(F.lit(1))).scalar().alias("events"),
    )
    return Report(
        {
            "members": members,
            "activity": activity,
            "yearly_metrics": yearly,
            "yearly_metrics_by_gender": by_gender,
            "leaders": leaderboards.leader(name_points),
            "leaders_by_gender": leaderboards.leader(gender_points, ["gender"]),
            "top3": top3,
            "top2_by_gender": top2,
            "podium": leaderboards.podium(top3, 3),
            "podium_by_gender": leaderboards.podium(top2, 2, ["gender"]),
            "summary": summary,
        }
    )


def report_figures(tables: dict[str, DataFrame], by: tuple[str, ...] = ()) -> DataFrame:
    """Report tables of different columns as one table, a row for each figure.

    ``report_table`` is the table's name, ``item`` the figure's (a metric, a
    value column, or the rank of a ``name``) and ``gender`` is ``all`` where a
    table has none.  ``by`` names columns that every table has.
    """
    parts = []
    for table, df in tables.items():
        kept = [c for c in (*by, "year", "gender", "name", "metric", "rank") if c in df.columns]
        if "metric" in kept:
            value = "share_pct" if "share_pct" in df.columns else "value"
            long = df.withColumnsRenamed({"metric": "item", value: "figure"})
        elif "rank" in kept:
            long = df.withColumn("item", F.col("rank").cast("string")).withColumnRenamed("points_gained", "figure")
        else:
            values = [F.col(c).cast("double").alias(c) for c in df.columns if c not in kept]
            long = df.select(*kept, *values).unpivot(kept, [c for c in df.columns if c not in kept], "item", "figure")
        parts.append(long.select(
            *by, F.lit(table).alias("report_table"), F.col("year").cast("int").alias("year"),
            (F.col("gender") if "gender" in kept else F.lit("all")).alias("gender"), "item",
            (F.col("name") if "name" in kept else F.lit(None).cast("string")).alias("name"),
            F.col("figure").cast("double").alias("value"),
        ))
    return reduce(DataFrame.unionByName, parts)


FIGURE_KEY = ["country_id", "report_table", "year", "gender", "item"]


def changed_figures(old: DataFrame, new: DataFrame) -> DataFrame:
    """Figures of country reports that were added, removed or changed, with
    their name and value before and after."""
    def side(figures: DataFrame, which: str) -> DataFrame:
        return figures.select(*FIGURE_KEY, F.struct("name", "value").alias(which))

    both = side(old, "old").join(side(new, "new"), FIGURE_KEY, "full_outer").filter(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.select(*FIGURE_KEY, change.alias("change"), *[
        F.col(f"{which}.{c}").alias(f"{which}_{c}") for which in ("old", "new") for c in ("name", "value")])


def country_tables(members: DataFrame, activity: DataFrame, as_of_year: int = AS_OF_YEAR) -> dict[str, DataFrame]:
    """Yearly metrics and leaders of every country, each from its own members.

    ``members`` has one row per link, with ``country_id`` and ``signup_year``;
    an event counts for the country of its link's member.  Every table has
    ``country_id``, and each country has its own range of years.
    """
    by = ["country_id"]
    # Summed first, so that a busy member joins with a few rows a year.
    events = cut_lineage(
        metrics.compact_events(activity).join(members.select("link", "country_id"), "link"), "country_events")
    return {
        "yearly_metrics": metrics.yearly_metrics(members, events, as_of_year, by=by),
        "yearly_metrics_by_gender": metrics.yearly_metrics_by_gender(members, events, by=by),
        "top_n_by_year": leaderboards.top_n(leaderboards.points_by(events, by), 3, by),
        "top_n_by_year_gender": leaderboards.top_n(
            leaderboards.gendered_points(events, members, groups=by), 2, [*by, "gender"]),
    }


# Tables a saved snapshot holds: no charts and no podiums.
SNAPSHOT_TABLES = (
    "members",
    "activity",
    "yearly_metrics",
    "yearly_metrics_by_gender",
    "leaders",
    "leaders_by_gender",
    "summary",
)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Declared schemas of a saved snapshot, so a missing table reads as empty.
SNAPSHOT_SCHEMAS = {
    "members": StructType(list(schemas.MEMBERS.fields)
                          + [StructField("signup_year", schemas.YEARLY_METRICS["year"].dataType)]),
    "activity": schemas.ACTIVITY,
    "yearly_metrics": schemas.YEARLY_METRICS,
    "yearly_metrics_by_gender": schemas.YEARLY_BY_GENDER,
    "leaders": _struct(("year", schemas.YEARLY_METRICS["year"].dataType), ("name", StringType()),
                       ("points_gained", LongType())),
    "leaders_by_gender": _struct(("year", schemas.YEARLY_METRICS["year"].dataType),
                                 ("gender", StringType()), ("name", StringType()),
                                 ("points_gained", LongType())),
    "summary": _struct(("first_year", schemas.YEARLY_METRICS["year"].dataType),
                       ("country_count", LongType()), ("num_pages", LongType()),
                       ("members", LongType()), ("events", LongType())),
}


def load_report_snapshot(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Read a snapshot written by ``write_report_snapshot``.

    Every table is read with its declared schema and columns in their
    written order; a table missing from the folder reads as empty.
    """
    tables = read_tables(spark, source_dir, SNAPSHOT_SCHEMAS)
    return {name: df.select(*SNAPSHOT_SCHEMAS[name].names) for name, df in tables.items()}


def report_from_saved(snapshot: dict[str, DataFrame], as_of_year: int = AS_OF_YEAR,
                      max_year: int = MAX_YEAR) -> Report:
    """The derived report from a loaded snapshot, keeping its saved metric tables.

    Saved members and activity are brought to the saved-table form
    (``MM/dd/yyyy`` signup text, midnight event times) and passed to
    ``report_from_snapshot`` with the saved yearly tables.
    """
    members = snapshot["members"]
    profiles = members.select(
        "name", "link", "score", "exercises_completed", "problems_solved",
        F.date_format("signup_date", "MM/dd/yyyy").alias("signup_date"), "gender", "country_id",
    )
    events = snapshot["activity"].select(
        "name", "link", F.col("event_date").cast("timestamp_ntz").alias("event_dt"), "year", "points",
        "event_type",
    )
    saved = {k: snapshot[k] for k in ("yearly_metrics", "yearly_metrics_by_gender")}
    return report_from_snapshot(profiles, events, saved, as_of_year, max_year)


def write_report_snapshot(report: Report, target_dir: str) -> dict[str, str]:
    """Write the report's present snapshot tables as Parquet; returns their paths.

    ``activity`` is partitioned by year so later reads of a year range prune
    whole folders.
    """
    present = {k: v for k, v in report.present().items() if k in SNAPSHOT_TABLES}
    names = write_tables(present, target_dir, partition_by={"activity": ["year"]})
    return {n: path_join(target_dir, n) for n in names}


# ---- from a saved snapshot -----------------------------------------------------------


def report_from_snapshot(profiles: DataFrame, events: DataFrame,
                         saved: dict[str, DataFrame] | None = None,
                         as_of_year: int = AS_OF_YEAR, max_year: int = MAX_YEAR) -> Report:
    """Derived report tables from saved members and events.

    Saved ``yearly_metrics`` and ``yearly_metrics_by_gender`` are kept as
    they are when given; otherwise they are computed.  Leaderboards, podiums,
    podium points, gender shares, the per-member points distribution and the
    chart series are derived.
    """
    saved = saved or {}
    members = cut_lineage(with_signup_year(one_member_per_link(profiles)))
    # Every derived table reads the events summed per (link, name, year,
    # type), materialised once, instead of scanning the raw events again.
    compact = cut_lineage(metrics.compact_events(events))
    yearly = saved.get("yearly_metrics")
    if yearly is None:
        yearly = metrics.yearly_metrics(members, compact, as_of_year)
    by_gender = saved.get("yearly_metrics_by_gender")
    if by_gender is None:
        by_gender = metrics.yearly_metrics_by_gender(members, compact)
    first = metrics.first_year_of(yearly)
    top3 = leaderboards.top_n(leaderboards.points_by(compact, []), 3)
    top2 = leaderboards.top_n(leaderboards.gendered_points(compact, members), 2, ["gender"])
    podium_gender = leaderboards.podium(top2, 2, ["gender"])
    cum = cut_lineage(distribution.member_cumulative_points(with_signup_year(profiles), compact,
                                                            max_year=max_year))
    return Report(
        {
            "profiles": profiles,
            "events": events,
            "yearly_metrics": yearly,
            "yearly_metrics_by_gender": by_gender,
            "top3": top3,
            "top2_by_gender": top2,
            "podium": leaderboards.podium(top3, 3),
            "podium_by_gender": podium_gender,
            "podium_side_by_side": leaderboards.podium_side_by_side(podium_gender),
            "podium_points": leaderboards.podium_points(top2, first, max_year),
            "gender_share": metrics.gender_share(by_gender, year=max_year),
            "yearly_series": metrics.year_filter(yearly, None, max_year).filter(
                F.col("year") >= first
            ),
            "metric_series_by_gender": metrics.metric_series_by_gender(by_gender, first, max_year),
            "points_distribution": distribution.points_distribution(
                metrics.year_filter(cum, None, max_year).filter(F.col("year") >= first)
            ),
        }
    )


# ---- CSV export ----------------------------------------------------------------------

# The six tables a report exports as CSV, with their file names.
CSV_TABLES = {
    "yearly_metrics": "yearly_metrics_df",
    "yearly_metrics_by_gender": "yearly_metrics_by_gender_df",
    "podium": "most_active_top3_df",
    "podium_by_gender": "most_active_top2_by_gender_df",
    "profiles": "profiles_df",
    "events": "events_df",
}


# A quoted value may hold line breaks, so one task reads a CSV file as a whole.
CSV_ROWS_PER_FILE = 500_000


def _csv_ready(df: DataFrame) -> DataFrame:
    """Dates as ``MM/dd/yyyy`` text, as the saved member table writes them."""
    cols = []
    for f in df.schema.fields:
        if f.dataType.typeName() == "date":
            cols.append(F.date_format(F.col(f.name), "MM/dd/yyyy").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def export_csv(report: Report, target_dir: str, rows_per_file: int = CSV_ROWS_PER_FILE) -> dict[str, str]:
    """Write the report's exportable tables as CSV folders with a header.

    Absent tables are skipped, and no file has more than ``rows_per_file`` rows.  Quoting keeps values exactly: quotes are
    escaped by doubling, empty strings stay empty, white space is kept.
    """
    written = {}
    for name, file_name in CSV_TABLES.items():
        df = report.get(name)
        if df is None:
            continue
        path = path_join(target_dir, file_name)
        (
            _csv_ready(df)
            .write.mode("overwrite")
            .option("header", True)
            .option("maxRecordsPerFile", rows_per_file)
            .option("escape", '"')
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
        written[file_name] = path
    return written


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """A table written by ``export_csv``, every column as text."""
    return (
        spark.read.option("header", True).option("escape", '"').option("multiLine", True).option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    )
