"""Members kept up to date from crawl to crawl by parsing only changed pages.

Each run stores what it parsed, together with a digest of the page.  The next
run compares digests and reads the HTML of new and changed pages alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from solvestats import schemas
from solvestats.config import DEFAULT_SITE, SiteConfig
from solvestats.operators.extract import activity_from_parsed, members_from_parsed, parse_parallelism, parse_profile_pages
from solvestats.operators.history import PROFILE_VALUES
from solvestats.session import cut_lineage
from solvestats.sources.pages import profile_fetches
from solvestats.streaming.sink import BATCH_COLUMN, KeyedTable

PARSED_PROFILES = StructType(
    [f for f in schemas.MEMBERS.fields if f.name != "country_id"]
    + [StructField("events", LongType()), StructField("digest", StringType())]
)


def parsed_profiles(path: str) -> KeyedTable:
    """The table below ``path`` in which runs keep what they parsed."""
    return KeyedTable(path, PARSED_PROFILES, ["link"])


def changed_pages(site_pages: DataFrame, known: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Current profile pages that are not in ``known`` (``link``, ``digest``).

    Digests are compared first, without moving any HTML.
    """
    fetches = profile_fetches(site_pages, site).select(
        F.col("url").alias("link"), "fetched_at", F.sha2("html", 256).alias("digest"), "html")
    latest = fetches.groupBy("link").agg(F.max_by(F.struct("fetched_at", "digest"), "fetched_at").alias("page")).select("link", "page.*")
    changed = latest.join(known, ["link", "digest"], "left_anti")
    # Dealt as for the parse, so that the HTML is moved once.
    pages = fetches.drop("digest").join(changed, ["link", "fetched_at"])
    return pages.repartition(parse_parallelism(site_pages.sparkSession), "link").dropDuplicates(["link"])


def refresh_profiles(site_pages: DataFrame, store: KeyedTable, run: int, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Parse what ``site_pages`` has new since the runs before ``run``.

    Returns all profiles with their number of events and ``parsed_in_run``, the
    run that last parsed them.  Repeating a run gives the same result.
    """
    spark = site_pages.sparkSession
    known = store.current(spark, before=run).select("link", "digest")
    parsed = cut_lineage(parse_profile_pages(changed_pages(site_pages, known, site), ["link", "digest"]), "changed_profiles")
    events = activity_from_parsed(parsed, "page_name").groupBy("link").agg(F.count(F.lit(1)).alias("events"))
    members = members_from_parsed(parsed, site).join(parsed.select("link", "digest"), "link").join(events, "link", "left")
    store.write_batch(members.withColumn("events", F.coalesce("events", F.lit(0).cast("long"))), run)
    return store.current(spark).select("link", *PROFILE_VALUES, "events", F.col(BATCH_COLUMN).cast("int").alias("parsed_in_run"))
