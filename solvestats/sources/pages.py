"""Stored page fetches: the current page per URL, failed fetches, damaged pages.

A fetch succeeds when its status is 200 and its HTML is not null (empty HTML
with status 200 succeeds).  The current page of a URL is its latest
successful fetch; failed fetches never replace or hide a successful one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solvestats.config import DEFAULT_SITE, SiteConfig
from solvestats.functions import code_point_length
from solvestats.session import cut_lineage


def is_success(status: str = "status", html: str = "html") -> Column:
    """True for a successful fetch: status 200 with non-null HTML."""
    return F.coalesce((F.col(status) == 200) & F.col(html).isNotNull(), F.lit(False))


def profile_fetches(site_pages: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Successful fetches of profile URLs (``<base>/users/<digits>``)."""
    pattern = rf"^\Q{site.users_url}\E/[0-9]+\z"
    return site_pages.filter(is_success() & F.col("url").rlike(pattern))


def current_pages(site_pages: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per URL with a successful fetch: its latest ``html`` and ``fetched_at``.

    A grouped ``max_by`` per URL; rows of one URL with equal ``fetched_at``
    are copies, so the choice among them does not matter and the result does
    not depend on row order or partitioning.  With ``partitions`` the fetches
    are hash-partitioned by URL into exactly that many partitions first; a
    later step partitioned the same way (the page parse) then reuses this
    shuffle instead of moving the HTML again.
    """
    ok = site_pages.filter(is_success()).select("url", "html", "fetched_at")
    if partitions:
        ok = ok.repartition(partitions, "url")
    latest = F.max_by(F.struct("html", "fetched_at"), F.col("fetched_at"))
    return (
        ok.groupBy("url")
        .agg(latest.alias("_p"))
        .select("url", F.col("_p.html").alias("html"), F.col("_p.fetched_at").alias("fetched_at"))
    )


def current_pages_of(site_pages: DataFrame, urls: DataFrame, partitions: int) -> DataFrame:
    """``current_pages`` of the URLs in ``urls`` alone, without moving other HTML.

    The latest fetch of each URL is found first, from times only.  That table is
    written, so that Spark knows its size: where it fits into memory, it is sent
    to the pages, and only pages it names are shuffled, into ``partitions``.
    """
    fetches = site_pages.filter(is_success()).select("url", "html", "fetched_at")
    latest = fetches.groupBy("url").agg(F.max("fetched_at").alias("latest"))
    wanted = cut_lineage(latest.join(urls.select("url"), "url", "left_semi"), "wanted_pages")
    found = fetches.join(wanted, "url").filter(F.col("fetched_at") == F.col("latest")).drop("latest")
    # Rows of a URL with equal times are copies.
    return found.repartition(partitions, "url").dropDuplicates(["url"])


def fetch_summary(site_pages: DataFrame) -> DataFrame:
    """Per URL: attempts, first and last fetch time, last status, any success.

    ``last_status`` is the status of a latest row; among several latest rows
    the larger status.
    """
    # Success is worked out where a fetch is read, so no HTML is sorted.
    fetches = site_pages.select("url", "status", "fetched_at", is_success().alias("success"))
    return fetches.groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max_by(F.col("status"), F.struct("fetched_at", "status")).alias("last_status"),
        F.max("success").alias("has_success"),
    )


def failed_fetches(site_pages: DataFrame) -> DataFrame:
    """URLs fetched but never successfully, for a refetch list."""
    return (
        fetch_summary(site_pages)
        .filter(~F.col("has_success"))
        .select(
            "url",
            F.col("attempts").cast("long"),
            "first_fetched_at",
            "last_fetched_at",
            F.col("last_status").cast("int"),
        )
    )


def damaged_pages(site_pages: DataFrame) -> DataFrame:
    """URLs whose latest successful fetch is cut off (does not end with ``</html>``).

    Trailing white space is ignored and the comparison ignores case; empty
    HTML is damaged.  ``html_chars`` is the length in code points.  Both are
    worked out where a fetch is read, so no HTML is sorted or shuffled.
    """
    tail = F.lower(F.regexp_replace("html", r"(?U)\s+$", ""))
    fetches = site_pages.filter(is_success()).select(
        "url",
        "fetched_at",
        (~F.coalesce(tail.endswith("</html>"), F.lit(False))).alias("damaged"),
        code_point_length(F.col("html")).alias("html_chars"),
    )
    state = F.struct("damaged", "html_chars", "fetched_at")
    latest = fetches.groupBy("url").agg(F.max_by(state, F.col("fetched_at")).alias("p"))
    return latest.filter("p.damaged").select("url", "p.fetched_at", "p.html_chars")
