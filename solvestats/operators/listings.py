"""Checks of listing coverage: pages promised versus stored, members claimed
versus listed, missing profile pages, and pages reachable by pagination."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solvestats.config import DEFAULT_SITE, SiteConfig
from solvestats.operators import extract
from solvestats.operators.extract import parse_all_listings, query_param
from solvestats.session import cut_lineage
from solvestats.sources.pages import current_pages, damaged_pages, fetch_summary, is_success


def listing_page_coverage(sizes: DataFrame, urls: DataFrame, current: DataFrame) -> DataFrame:
    """Per country: pages promised by the first page, pages stored, pages missing."""
    stored = (
        urls.join(current.select("url"), "url", "left_semi")
        .groupBy("country_id")
        .agg(F.count(F.lit(1)).alias("stored_pages"))
    )
    return sizes.join(stored, "country_id", "left").select(
        F.col("country_id").cast("long"),
        F.col("num_pages").cast("int").alias("expected_pages"),
        F.coalesce("stored_pages", F.lit(0)).cast("long").alias("stored_pages"),
        (F.col("num_pages") - F.coalesce("stored_pages", F.lit(0))).cast("long")
        .alias("missing_pages"),
    )


def listing_count_check(sizes: DataFrame, roster: DataFrame) -> DataFrame:
    """Per country: claimed member count against roster links extracted."""
    listed = roster.groupBy("country_id").agg(F.count(F.lit(1)).alias("listed"))
    return sizes.join(listed, "country_id", "left").select(
        F.col("country_id").cast("long"),
        F.col("country_count").cast("long").alias("claimed"),
        F.coalesce("listed", F.lit(0)).cast("long").alias("listed"),
        (F.col("country_count") - F.coalesce("listed", F.lit(0))).cast("long").alias("difference"),
        F.col("from_option").cast("boolean"),
    )


def missing_profile_pages(roster: DataFrame, site_pages: DataFrame) -> DataFrame:
    """Roster members without a successful stored profile fetch, with attempts."""
    summary = fetch_summary(site_pages).withColumnRenamed("url", "link")
    return (
        roster.join(summary, "link", "left")
        .filter(~F.coalesce("has_success", F.lit(False)))
        .select(
            "link",
            "name",
            F.col("country_id").cast("long"),
            F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
            F.col("last_status").cast("int"),
        )
    )


def pagination_edges(current: DataFrame, site: SiteConfig = DEFAULT_SITE,
                     parsed: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Listing pages as graph nodes ``(country_id, page)`` and link edges.

    Nodes are current pages at a canonical listing URL.  An edge runs from a
    node to the node of the same country whose page number a pagination href
    names with exactly that country.  ``parsed`` may pass the result of
    ``parse_all_listings`` to reuse it.
    """
    if parsed is None:
        parsed = parse_all_listings(current, site)
    nodes = parsed.select("country_id", "page")
    hrefs = parsed.select("country_id", "page", F.explode("pagination_hrefs").alias("href"))
    target = query_param(F.col("href"), "page")
    edges = (
        hrefs.filter(query_param(F.col("href"), "country") == F.col("country_id").cast("string"))
        .filter(target.rlike("^[0-9]+$"))
        .select("country_id", "page", target.try_cast("int").alias("to_page"))
        .filter(F.col("to_page").isNotNull())
        .distinct()
    )
    reachable = edges.join(
        nodes.withColumnRenamed("page", "to_page"), ["country_id", "to_page"], "left_semi"
    )
    return nodes, reachable


# Neighbouring pages that one search step walks as a whole.
PAGES_PER_BLOCK = 10_000


def _block_search():
    """A function taking the links out of one block of pages and the depths known
    there, and returning the depths they lead to, in the block and just outside."""
    def search(links, known):
        import heapq

        import pandas as pd

        depths, targets = dict(zip(known["page"].tolist(), known["depth"].tolist())), {}
        for page, target in zip(links["page"].tolist(), links["to_page"].tolist()):
            targets.setdefault(page, []).append(target)
        waiting = [(depth, page) for page, depth in depths.items()]
        heapq.heapify(waiting)
        while waiting:
            depth, page = heapq.heappop(waiting)
            if depth > depths[page]:
                continue
            for target in targets.get(page, ()):
                if depth + 1 < depths.get(target, depth + 2):
                    depths[target] = depth + 1
                    heapq.heappush(waiting, (depth + 1, target))
        found = pd.DataFrame({"page": list(depths), "depth": list(depths.values())})
        found.insert(0, "country_id", known["country_id"].iloc[0] if len(known) else 0)
        return found

    return search


def follow_pagination(current: DataFrame, site: SiteConfig = DEFAULT_SITE,
                      parsed: DataFrame | None = None,
                      pages_per_block: int = PAGES_PER_BLOCK) -> DataFrame:
    """Pages reachable from each country's first page, with the fewest link steps.

    Listing pages mostly link to their neighbours, so the longest shortest path
    grows with a country's pages.  Each round therefore follows all links inside
    a block of neighbouring pages at once and hands depths on only where links
    leave it.  Rounds run until no depth changes: their number is that of blocks
    a shortest path passes through, and a group never holds more than one block.
    """
    def in_blocks(pages: DataFrame) -> DataFrame:
        block = F.floor(F.col("page") / pages_per_block)
        return pages.withColumn("block", block).groupBy("country_id", "block")

    nodes, edges = pagination_edges(current, site, parsed)
    edges = cut_lineage(edges, "pagination_edges")
    reached = nodes.filter(F.col("page") == 1).select("country_id", "page", F.lit(0).alias("depth"))
    before = None
    while True:
        reached = cut_lineage(reached, "pagination_search")
        # Depths only fall and pages only join, so equal figures mean equal tables.
        figures = reached.agg(F.count(F.lit(1)), F.sum("depth")).first()
        if figures == before:
            break
        before = figures
        found = in_blocks(edges).cogroup(in_blocks(reached)).applyInPandas(
            _block_search(), "country_id long, page int, depth int")
        reached = found.groupBy("country_id", "page").agg(F.min("depth").alias("depth"))
    return reached.select(
        F.col("country_id").cast("long"), F.col("page").cast("int"), F.col("depth").cast("int")
    )


def crawl_plan(countries: DataFrame, site_pages: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Pages to fetch next so that every country's report is complete and current.

    Needed are the first listing page of each of ``countries``, all listing pages
    that stored first pages promise, and the profiles of listed members.  A needed
    page is planned if it is ``missing`` (never fetched successfully), ``damaged`` (its HTML is
    cut off) or, for profiles, ``changed``: a listing fetched later shows another
    score.  ``attempts`` counts the fetches so far, failed ones included.
    """
    width = extract.parse_parallelism(site_pages.sparkSession)
    parsed = cut_lineage(parse_all_listings(current_pages(site_pages, width), site), "listing_parse")
    urls = extract.listing_urls(extract.sizes_from_parsed(parsed, site), site)
    first = countries.select("country_id", extract.listing_url(F.col("country_id"), F.lit(1), site).alias("url"))
    pages = first.unionByName(urls.select("country_id", "url")).distinct()

    listed = cut_lineage(extract.listed_members(parsed, urls, site), "listed_members")
    scores = extract.extract_members(*extract.roster_pages(listed, site_pages), site).select("link", "score")
    profiles = listed.join(scores, "link", "left").select(
        "country_id", F.col("link").alias("url"), F.col("fetched_at").alias("listed_at"),
        (F.col("listed_score") != F.col("score")).alias("other_score"))
    needed = pages.unionByName(profiles.join(pages, "url", "left_anti"), allowMissingColumns=True)

    latest = site_pages.filter(is_success()).groupBy("url").agg(F.max("fetched_at").alias("current_at"))
    state = needed.join(fetch_summary(site_pages).select("url", "attempts"), "url", "left").join(latest, "url", "left").join(
        damaged_pages(site_pages).select("url", F.lit(True).alias("damaged")), "url", "left")
    reason = (F.when(F.col("current_at").isNull(), "missing").when(F.col("damaged"), "damaged")
              .when(F.col("other_score") & (F.col("listed_at") > F.col("current_at")), "changed"))
    return state.withColumn("reason", reason).filter("reason IS NOT NULL").select(
        "url", F.col("country_id").cast("long"), "reason", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"))
