"""Queries over stored page fetches (``site_pages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvestats.config import AS_OF_YEAR, DEFAULT_SITE
from solvestats.operators import extract, history, listings, metrics
from solvestats.operators.members import with_signup_year_from_date
from solvestats.plans import refresh
from solvestats.session import cut_lineage, new_run_dir
from solvestats.sources import pages
from solvestats.sources.tables import read_parquet, read_table
from solvestats import schemas


def _site_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site_pages")


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    # Partitioned by URL to the parse width, so page parsing reuses this shuffle.
    return pages.current_pages(_site_pages(spark, data_dir), extract.parse_parallelism(spark))


def ingest_site_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current-pages table (one row per URL) and return it.

    The rows are already hash-partitioned by URL, so each URL's page lands in
    exactly one file without another shuffle.
    """
    target = new_run_dir(spark, "current_pages")
    _current(spark, data_dir).write.mode("overwrite").parquet(target)
    return read_parquet(spark, target, schemas.CURRENT_PAGES)


def failed_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.failed_fetches(_site_pages(spark, data_dir))


def quarantine_truncated_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write damaged current pages to a quarantine table and return them."""
    damaged = pages.damaged_pages(_site_pages(spark, data_dir))
    target = new_run_dir(spark, "page_quarantine")
    damaged.write.mode("overwrite").parquet(target)
    return read_parquet(spark, target, damaged.schema)


def _sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.listing_sizes(_current(spark, data_dir), DEFAULT_SITE)


def listing_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sizes(spark, data_dir).select("country_id", "country_count", "num_pages")


def listing_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.listing_urls(_sizes(spark, data_dir), DEFAULT_SITE)


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every canonical listing page parsed once and written, for reuse."""
    parsed = extract.parse_all_listings(_current(spark, data_dir), DEFAULT_SITE)
    return cut_lineage(parsed, "listing_parse")


def _roster(spark: SparkSession, data_dir: str, listings_parsed: DataFrame | None = None) -> DataFrame:
    parsed = listings_parsed if listings_parsed is not None else _listings(spark, data_dir)
    urls = extract.listing_urls(extract.sizes_from_parsed(parsed, DEFAULT_SITE), DEFAULT_SITE)
    return extract.roster_from_parsed(parsed, urls, DEFAULT_SITE)


def extract_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return _roster(spark, data_dir)


def _profiles(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return extract.roster_pages(_roster(spark, data_dir), _site_pages(spark, data_dir))


def extract_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.extract_members(*_profiles(spark, data_dir), DEFAULT_SITE)


def extract_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.extract_activity(*_profiles(spark, data_dir), DEFAULT_SITE)


def listing_page_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    current = _current(spark, data_dir)
    sizes = extract.listing_sizes(current, DEFAULT_SITE)
    urls = extract.listing_urls(sizes, DEFAULT_SITE)
    return listings.listing_page_coverage(sizes, urls, current)


def listing_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = _listings(spark, data_dir)
    sizes = extract.sizes_from_parsed(parsed, DEFAULT_SITE)
    return listings.listing_count_check(sizes, _roster(spark, data_dir, parsed))


def missing_profile_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.missing_profile_pages(_roster(spark, data_dir), _site_pages(spark, data_dir))


def follow_pagination(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.follow_pagination(
        _current(spark, data_dir), DEFAULT_SITE, parsed=_listings(spark, data_dir)
    )


def crawl_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages to fetch next, with the reason for each."""
    return listings.crawl_plan(read_table(spark, data_dir, "countries"), _site_pages(spark, data_dir), DEFAULT_SITE)


def yearly_metrics_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship yearly metrics computed straight from stored pages.

    Each profile page is parsed once; the parse is checkpointed and feeds
    both the member and the event side.
    """
    parsed = cut_lineage(extract.extract_profiles(*_profiles(spark, data_dir), DEFAULT_SITE))
    members = with_signup_year_from_date(extract.members_from_parsed(parsed, DEFAULT_SITE,
                                                                     F.col("roster_name")))
    events = extract.activity_from_parsed(parsed)
    return metrics.yearly_metrics(members, events, AS_OF_YEAR)


# ---- profiles over time -------------------------------------------------------

# Fetches before this time were known when the site was crawled for the first time.
FIRST_CRAWL_END = "2026-03-16 00:00:00"


def member_history_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each profile, with the time for which it held."""
    parsed = extract.parse_profile_fetches(_site_pages(spark, data_dir), DEFAULT_SITE, with_resolutions=False)
    return history.profile_versions(extract.members_from_parsed(parsed, DEFAULT_SITE))


def activity_with_profile_then(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its member's name, score and gender at that time."""
    parsed = cut_lineage(extract.parse_profile_fetches(_site_pages(spark, data_dir), DEFAULT_SITE), "profile_fetches")
    versions = history.profile_versions(extract.members_from_parsed(parsed, DEFAULT_SITE))
    latest = parsed.groupBy("link").agg(F.max("fetched_at").alias("fetched_at"))
    events = extract.activity_from_parsed(parsed.join(latest, ["link", "fetched_at"]), "page_name").drop("name")
    return history.with_profile_then(events, versions, ["name", "score", "gender"])


def refresh_changed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles after two crawls, of which the second parses only changed pages."""
    fetches = _site_pages(spark, data_dir)
    store = refresh.parsed_profiles(new_run_dir(spark, "parsed_profiles"))
    known = fetches.filter(F.col("fetched_at") < F.lit(FIRST_CRAWL_END).cast("timestamp_ntz"))
    refresh.refresh_profiles(known, store, 1, DEFAULT_SITE)
    return refresh.refresh_profiles(fetches, store, 2, DEFAULT_SITE)
