"""Report queries: each builds a report and writes its tables.  They return the
report's figures, or a manifest with each table's name, row count and path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvestats.config import AS_OF_YEAR, MAX_YEAR
from solvestats.operators import extract, metrics
from solvestats.operators.listings import listing_page_coverage
from solvestats.operators.members import snapshot_members, with_signup_year_from_date
from solvestats.plans import report as plan
from solvestats.schemas import TABLE_SCHEMAS
from solvestats.session import cut_lineage, new_run_dir, path_join
from solvestats.sources.pages import current_pages
from solvestats.sources.snapshot import read_tables, write_tables
from solvestats.sources.tables import read_table


def _stored(spark: SparkSession, tables: dict[str, DataFrame], paths: dict[str, str]) -> dict[str, DataFrame]:
    """The written copies, so that counting them computes nothing again."""
    return {name: spark.read.schema(tables[name].schema).parquet(path) for name, path in paths.items()}


def _written(spark: SparkSession, tables: dict[str, DataFrame], target: str) -> DataFrame:
    paths = {name: path_join(target, name) for name in write_tables(tables, target)}
    return plan.manifest(spark, _stored(spark, tables, paths), paths)


def build_country_report(spark: SparkSession, data_dir: str, country_id: int | None = None,
                         target: str | None = None) -> DataFrame:
    """One country's full report from stored pages.

    Without ``country_id`` it is the country whose listing claims the most
    members (the smallest id of several).  All tables, members and activity
    among them, are written below ``target`` (by default a new folder in the
    shared storage); the yearly metrics, leaders and top names are returned as
    one table with a row for each figure.
    """
    site_pages = read_table(spark, data_dir, "site_pages")
    if country_id is None:
        sizes = extract.listing_sizes(current_pages(site_pages, extract.parse_parallelism(spark)))
        largest = sizes.orderBy(F.desc_nulls_last("country_count"), "country_id").first()
        # No country has this id, so a site without listings gives an empty report.
        country_id = largest.country_id if largest else -1
    tables = plan.build_report_from_pages(site_pages, country_id).present()
    target = target or new_run_dir(spark, "country_report")
    paths = {name: path_join(target, name) for name in write_tables(tables, target)}
    stored = _stored(spark, tables, paths)
    figures = plan.report_figures({
        "yearly_metrics": metrics.yearly_metric_series(stored["yearly_metrics"], None, None),
        "yearly_metrics_by_gender": stored["yearly_metrics_by_gender"],
        "top_n_by_year": stored["top3"],
        "top_n_by_year_gender": stored["top2_by_gender"],
    })
    return figures.select(F.lit(country_id).cast("long").alias("country_id"), "*").withColumn(
        "value", F.col("value").cast("long"))


def write_report_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report from stored pages and save its snapshot tables."""
    rep = plan.build_report_from_pages(read_table(spark, data_dir, "site_pages"))
    paths = plan.write_report_snapshot(rep, new_run_dir(spark, "report_snapshot"))
    return plan.manifest(spark, _stored(spark, rep.present(), paths), paths)


def _extracted(site_pages: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Listing sizes, listing pages read, members and events of the stored pages."""
    current = current_pages(site_pages, extract.parse_parallelism(site_pages.sparkSession))
    parsed = cut_lineage(extract.parse_all_listings(current), "listing_parse")
    sizes = extract.sizes_from_parsed(parsed)
    urls = extract.listing_urls(sizes)
    roster = extract.roster_from_parsed(parsed, urls)
    profiles = cut_lineage(extract.extract_profiles(*extract.roster_pages(roster, site_pages)), "profile_parse")
    members = with_signup_year_from_date(extract.members_from_parsed(profiles, fallback_name=F.col("roster_name")))
    return sizes, listing_page_coverage(sizes, urls, current), members, extract.activity_from_parsed(profiles)


def _summaries(sizes: DataFrame, coverage: DataFrame, members: DataFrame, activity: DataFrame) -> DataFrame:
    found = members.groupBy("country_id").agg(
        F.count(F.lit(1)).alias("members"), F.min("signup_year").alias("first_signup"))
    solved = activity.groupBy("link").agg(F.count(F.lit(1)).alias("events"), F.min("year").alias("first_event"))
    solved = solved.join(members.select("link", "country_id"), "link").groupBy("country_id").agg(
        F.sum("events").alias("events"), F.min("first_event").alias("first_event"))
    first_year = F.least(F.coalesce("first_signup", F.lit(AS_OF_YEAR)), "first_event")
    return (
        sizes.join(coverage.select("country_id", "stored_pages"), "country_id")
        .join(found, "country_id", "left").join(solved, "country_id", "left")
        .select("country_id", F.when(F.col("members") > 0, first_year).cast("int").alias("first_year"),
                "country_count", "num_pages", F.col("stored_pages").alias("pages_read"),
                F.coalesce("members", F.lit(0)).cast("long").alias("members"),
                F.coalesce("events", F.lit(0)).cast("long").alias("events"))
    )


def country_reports(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Every country's yearly metrics and leaders, from its own members alone.

    Written below ``target`` (by default a new folder in the shared storage),
    each once with all countries, are these four tables, the members, their
    activity and a summary of each country.  The yearly metrics and leaders are
    returned as one table with a row for each figure.
    """
    return _country_reports(read_table(spark, data_dir, "site_pages"), target or new_run_dir(spark, "country_reports"))


def _country_reports(site_pages: DataFrame, target: str) -> DataFrame:
    sizes, coverage, members, activity = _extracted(site_pages)
    found = {"members": members, "activity": activity.join(members.select("link", "country_id"), "link", "left")}
    # The other tables read these two as written, so that events are cleaned once.
    found = _stored(site_pages.sparkSession, found, {name: path_join(target, name) for name in write_tables(found, target)})
    members, activity = found["members"], found["activity"].drop("country_id")
    write_tables({"summary": _summaries(sizes, coverage, members, activity)}, target)
    tables = plan.country_tables(members, activity)
    paths = {name: path_join(target, name) for name in write_tables(tables, target)}
    figures = plan.report_figures(_stored(site_pages.sparkSession, tables, paths), by=("country_id",))
    return figures.withColumn("value", F.col("value").cast("long"))


# Fetches before this time were known when the earlier report was made.
EARLIER_REPORT = "2026-03-16 00:00:00"


def report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the report of all fetches changes in the one saved before some of them."""
    site_pages = read_table(spark, data_dir, "site_pages")
    before = site_pages.filter(F.col("fetched_at") < F.lit(EARLIER_REPORT).cast("timestamp_ntz"))
    saved = cut_lineage(_country_reports(before, new_run_dir(spark, "country_reports")), "saved_report")
    return plan.changed_figures(saved, _country_reports(site_pages, new_run_dir(spark, "country_reports")))


def report_summary_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of each country: members claimed and extracted, listing
    pages promised and read, events, and the first year of its yearly metrics."""
    return _summaries(*_extracted(read_table(spark, data_dir, "site_pages")))


def report_from_saved_metrics(spark: SparkSession, data_dir: str, through_year: int = 2024) -> DataFrame:
    """A report rebuilt from a snapshot whose metrics are older than its events.

    The snapshot holds all members and events, and metrics of the events up to
    ``through_year``.  Those stay as saved; leaders, podium points and the
    points distribution come from all events.  A row for each figure.
    """
    saved = new_run_dir(spark, "report_snapshot")
    stored = {name: read_table(spark, data_dir, name) for name in ("profile_snapshot", "event_snapshot")}
    members = snapshot_members(stored["profile_snapshot"])
    before = stored["event_snapshot"].filter(F.col("year") <= through_year)
    write_tables(stored | {"yearly_metrics": metrics.yearly_metrics(members, before, AS_OF_YEAR),
                           "yearly_metrics_by_gender": metrics.yearly_metrics_by_gender(members, before)}, saved)
    wanted = {k: plan.SNAPSHOT_SCHEMAS[k] for k in ("yearly_metrics", "yearly_metrics_by_gender")}
    read = read_tables(spark, saved, wanted | {name: TABLE_SCHEMAS[name] for name in stored})
    report = plan.report_from_snapshot(read.pop("profile_snapshot"), read.pop("event_snapshot"), read).tables
    series = metrics.yearly_metric_series(report["yearly_metrics"], None, None)
    return plan.report_figures({
        "yearly_metrics": series,
        "yearly_metrics_by_gender": report["yearly_metrics_by_gender"],
        "gender_share": report["gender_share"].withColumn("year", F.lit(MAX_YEAR)),
        "top_n_by_year": report["top3"],
        "top_n_by_year_gender": report["top2_by_gender"],
        "podium_points": report["podium_points"],
        "points_distribution": report["points_distribution"],
    })


def save_metrics(spark: SparkSession, data_dir: str, target: str) -> None:
    """Save the yearly metrics, overall and by gender, of the stored tables."""
    members = snapshot_members(read_table(spark, data_dir, "profile_snapshot"))
    events = read_table(spark, data_dir, "event_snapshot")
    write_tables({"yearly_metrics": metrics.yearly_metrics(members, events, AS_OF_YEAR),
                  "yearly_metrics_by_gender": metrics.yearly_metrics_by_gender(members, events)}, target)


def rebuild_report(spark: SparkSession, data_dir: str, saved_dir: str) -> plan.Report:
    """Derived report that keeps the metrics saved in ``saved_dir`` as they stand."""
    wanted = {k: plan.SNAPSHOT_SCHEMAS[k] for k in ("yearly_metrics", "yearly_metrics_by_gender")}
    return plan.report_from_snapshot(
        read_table(spark, data_dir, "profile_snapshot"),
        read_table(spark, data_dir, "event_snapshot"),
        read_tables(spark, saved_dir, wanted),
    )


def _snapshot_report(spark: SparkSession, data_dir: str) -> plan.Report:
    saved = new_run_dir(spark, "saved_metrics")
    save_metrics(spark, data_dir, saved)
    return rebuild_report(spark, data_dir, saved)


def report_from_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derived report (leaders, podiums, shares, distribution) from saved tables
    and their saved metrics."""
    return _written(spark, _snapshot_report(spark, data_dir).present(), new_run_dir(spark, "snapshot_report"))


def export_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the snapshot report's six tables as CSV folders."""
    paths = plan.export_csv(_snapshot_report(spark, data_dir), new_run_dir(spark, "report_csv"))
    return plan.manifest(spark, {name: plan.read_csv(spark, path) for name, path in paths.items()}, paths)
