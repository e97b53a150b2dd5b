"""Extraction jobs: stored pages into listing sizes, rosters, members and events.

Pages are parsed once per job by an Arrow batch function (``mapInArrow``)
that emits raw strings only; URL arithmetic, number and date parsing and
deduplication then run as Spark expressions and grouped aggregations.  Only
the pages a job needs reach the parser: the current pages are filtered (first
listing pages, listing URLs, roster links) before the Python step, because
column pruning and filters cannot pass through it.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from solvestats import schemas
from solvestats.config import DEFAULT_SITE, SiteConfig
from solvestats.functions import digits_to_long, signup_date_and_gender
from solvestats.operators import html as html_reader
from solvestats.operators.clean import clean_page_activity
from solvestats.operators.members import pick_per_key
from solvestats.session import cut_lineage, default_parallelism
from solvestats.sources.pages import current_pages_of, profile_fetches

# Executors run the page readers without needing this package installed.
cloudpickle.register_pickle_by_value(html_reader)


def parse_parallelism(spark) -> int:
    """Partitions for the CPU-bound page parse: every core busy, at least as
    many partitions as the configured shuffle width."""
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle, 2 * default_parallelism(spark))


def _parse(pages: DataFrame, kind: str, keep: list[str], with_resolutions: bool = True,
           key: list[str] | None = None) -> DataFrame:
    parse_schema = schemas.LISTING_PARSE if kind == "listing" else schemas.PROFILE_PARSE
    fields = [f for f in parse_schema.fields if f.name != "url"]
    out = StructType([pages.schema[c] for c in keep] + fields)
    reader = html_reader.batch_reader(kind, keep, to_arrow_schema(out), with_resolutions)
    # Parsing costs far more per byte than moving the page, and adaptive
    # execution would otherwise merge a few thousand pages into one or two
    # tasks; an explicit hash repartition on the page URL keeps every core
    # busy and stays deterministic when a task is retried.  When the pages
    # come from ``current_pages(..., parse_parallelism(spark))`` they are
    # already partitioned this way and Spark drops this repartition.
    spread = pages.repartition(parse_parallelism(pages.sparkSession), *(key or keep[:1]))
    return spread.select(*keep, "html").mapInArrow(reader, out)


def parse_listing_pages(pages: DataFrame, keep: list[str]) -> DataFrame:
    """Listing pages (with their ``url``) parsed into ``options``,
    ``pagination_hrefs`` and ``rows`` arrays; ``keep`` columns pass through."""
    return _parse(pages, "listing", keep, key=["url"])


def parse_profile_pages(pages: DataFrame, keep: list[str], with_resolutions: bool = True,
                        key: list[str] | None = None) -> DataFrame:
    """Profile pages with raw ``page_name``, counters, signup text and resolutions.

    Pages are dealt to tasks by the ``key`` columns, by default the first kept one.
    """
    return _parse(pages, "profile", keep, with_resolutions, key)


# ---- URLs ----------------------------------------------------------------------


def listing_url(country_id, page, site: SiteConfig = DEFAULT_SITE):
    """Canonical listing URL ``<base>/users?country=C&page=P&title=0``."""
    return F.format_string(site.users_url + "?country=%d&page=%d&title=0", country_id, page)


def query_param(href, name: str):
    """Value of query parameter ``name`` in a URL or relative href, else null."""
    value = F.regexp_extract(href, rf"[?&]{name}=([^&#]*)", 1)
    return F.when(href.rlike(rf"[?&]{name}="), value)


def first_listing_pages(current: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Current pages that are exactly some country's first listing page."""
    pattern = "^" + site.users_url.replace(".", r"\.") + r"\?country=([0-9]+)&page=1&title=0$"
    cid = F.regexp_extract("url", pattern, 1).try_cast("long")
    candidates = current.filter(F.col("url").rlike(pattern)).withColumn("country_id", cid)
    return candidates.filter(F.col("url") == listing_url(F.col("country_id"), F.lit(1), site))


# ---- listing jobs ----------------------------------------------------------------


def listing_sizes(current: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Per country: member count and listing pages, read from its first page.

    The count is the first parenthesised number in the country's own option
    of ``select#country``; pages are ``max(1, ceil(count / page_size))``.
    Without it, pages are the largest page number among pagination links of
    that exact country (1 if none) and the count is estimated as pages times
    the page size.
    """
    parsed = parse_listing_pages(first_listing_pages(current, site), ["country_id"])
    return sizes_from_parsed(parsed, site)


def sizes_from_parsed(parsed: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """``listing_sizes`` from parsed first listing pages (``country_id`` plus
    the parse arrays; a ``page`` column, when present, selects page 1)."""
    if "page" in parsed.columns:
        parsed = parsed.filter(F.col("page") == 1)
    cid = F.col("country_id").cast("string")
    own = F.filter(
        "options",
        lambda o: (o["value"] == cid) & o["text"].rlike(r"\([0-9]+\)"),
    )
    count = F.regexp_extract(F.try_element_at(own, F.lit(1))["text"], r"\(([0-9]+)\)", 1)
    count = F.when(F.size(own) > 0, count.try_cast("long"))
    pages = F.transform(
        F.filter("pagination_hrefs", lambda h: query_param(h, "country") == cid),
        lambda h: query_param(h, "page").try_cast("int"),
    )
    fallback_pages = F.coalesce(F.array_max(pages), F.lit(1))
    from_option = count.isNotNull()
    num_pages = F.when(
        from_option, F.greatest(F.lit(1), F.ceil(count / F.lit(site.page_size))).cast("int")
    ).otherwise(fallback_pages)
    country_count = F.when(from_option, count).otherwise(
        fallback_pages.cast("long") * site.page_size
    )
    return parsed.select(
        F.col("country_id").cast("long"),
        country_count.cast("long").alias("country_count"),
        num_pages.cast("int").alias("num_pages"),
        from_option.alias("from_option"),
    )


def listing_urls(sizes: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """One URL per country and page number from 1 to ``num_pages``."""
    pages = F.when(F.col("num_pages") >= 1, F.sequence(F.lit(1), F.col("num_pages"))).otherwise(
        F.array().cast("array<int>")
    )
    return sizes.select("country_id", F.explode(pages).alias("page")).select(
        "country_id", F.col("page").cast("int"), listing_url(F.col("country_id"), F.col("page"), site)
        .alias("url")
    )


def absolute_link(href, site: SiteConfig = DEFAULT_SITE):
    return F.when(href.startswith("http"), href).otherwise(F.concat(F.lit(site.base_url), href))


def extract_roster(current: DataFrame, urls: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Members named on the stored listing pages, one row per profile link.

    A link listed several times keeps its first occurrence by country, page
    number and row position.
    """
    # The prefix filter is on the grouping key of the current-page
    # aggregation, so Spark applies it before that shuffle (and as a Parquet
    # string-prefix filter at the scan): profile pages never reach this job.
    listing = current.filter(F.col("url").startswith(site.users_url + "?"))
    pages = listing.join(urls.select("url", "country_id", "page"), "url")
    return roster_from_parsed(parse_listing_pages(pages, ["country_id", "page"]), urls, site)


def canonical_listing_pages(current: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Current pages at a canonical listing URL, with their ``country_id`` and ``page``."""
    pattern = "^" + site.users_url.replace(".", r"\.") + r"\?country=([0-9]+)&page=([0-9]+)&title=0$"
    cand = current.filter(F.col("url").rlike(pattern)).select(
        "url",
        "html",
        F.regexp_extract("url", pattern, 1).try_cast("long").alias("country_id"),
        F.regexp_extract("url", pattern, 2).try_cast("int").alias("page"),
        "fetched_at",
    )
    return cand.filter(F.col("url") == listing_url(F.col("country_id"), F.col("page"), site))


def parse_all_listings(current: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Every canonical listing page parsed once (keyed by country and page).

    Listing sizes (page 1), the roster (pages in ``listing_urls``) and the
    pagination graph can all be read from this one parse.
    """
    return parse_listing_pages(canonical_listing_pages(current, site), ["country_id", "page", "fetched_at"])


def roster_from_parsed(parsed: DataFrame, urls: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """``extract_roster`` from parsed listing pages, keeping the pages in ``urls``."""
    return listed_members(parsed, urls, site).select(F.col("country_id").cast("long"), "name", "link")


def listed_members(parsed: DataFrame, urls: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """The roster with each member's ``listed_score`` (null without digits) and
    what else ``parsed`` keeps of the listing page."""
    parsed = parsed.join(urls.select("country_id", "page"), ["country_id", "page"], "left_semi")
    pieces = [f.name for f in schemas.LISTING_PARSE.fields if f.name != "rows"]
    kept = [c for c in parsed.columns if c not in ("rows", *pieces)]
    score = F.when(F.col("r.score_raw").rlike("[0-9]"), digits_to_long(F.col("r.score_raw")))
    rows = parsed.select(*kept, F.explode("rows").alias("r")).select(
        *kept,
        F.col("r.pos").alias("pos"),
        F.col("r.name").alias("name"),
        absolute_link(F.col("r.href"), site).alias("link"),
        score.alias("listed_score"),
    )
    return pick_per_key(rows, ["link"], [F.col("country_id"), F.col("page"), F.col("pos")])


def roster_pages(roster: DataFrame, site_pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The roster, written once, and the current profile pages of its members."""
    roster = cut_lineage(roster, "roster")
    urls = roster.select(F.col("link").alias("url"))
    return roster, current_pages_of(site_pages, urls, parse_parallelism(site_pages.sparkSession))


def _profile_pages(roster: DataFrame, current: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    # Roster links may point at any URL, so no prefix filter is applied here.
    return roster.select("link", F.col("name").alias("roster_name"), "country_id").join(
        current.select(F.col("url").alias("link"), "html"), "link"
    )


def parse_profile_fetches(site_pages: DataFrame, site: SiteConfig = DEFAULT_SITE,
                          with_resolutions: bool = True) -> DataFrame:
    """Every successful profile fetch parsed once, copies of a fetch included."""
    key = ["link", "fetched_at"]
    fetches = profile_fetches(site_pages, site).select(F.col("url").alias("link"), "fetched_at", "html")
    # Dealt as for the parse, so that one shuffle serves both.
    once = fetches.repartition(parse_parallelism(site_pages.sparkSession), *key).dropDuplicates(key)
    return parse_profile_pages(once, key, with_resolutions, key)


def members_from_parsed(parsed: DataFrame, site: SiteConfig = DEFAULT_SITE,
                        fallback_name=None) -> DataFrame:
    """Typed member columns from parsed profile pages."""
    date, gender = signup_date_and_gender(F.col("signup_text"), site.site_name)
    name = F.col("page_name") if fallback_name is None else F.coalesce("page_name", fallback_name)
    return parsed.select(
        name.alias("name"),
        "link",
        digits_to_long(F.col("score_raw")).alias("score"),
        digits_to_long(F.col("exercises_raw")).alias("exercises_completed"),
        digits_to_long(F.col("problems_raw")).alias("problems_solved"),
        date.alias("signup_date"),
        gender.alias("gender"),
        *[c for c in parsed.columns if c in ("country_id", "fetched_at")],
    )


def extract_members(roster: DataFrame, current: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """One typed member per roster link whose profile page is current."""
    parsed = parse_profile_pages(
        _profile_pages(roster, current, site), ["link", "roster_name", "country_id"],
        with_resolutions=False,
    )
    return members_from_parsed(parsed, site, F.col("roster_name"))


def activity_from_parsed(parsed: DataFrame, name_col: str = "name") -> DataFrame:
    """Solved-task events of parsed profile pages, cleaned like resolution cells.

    ``parsed`` has one page per link.
    """
    return clean_page_activity(parsed.select("link", F.col(name_col).alias("name"), "resolutions"))


def extract_profiles(roster: DataFrame, current: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Parse every roster member's current profile page once.

    Returns the raw parse with the member's final ``name`` (page name, else
    roster name), ready for ``members_from_parsed`` and
    ``activity_from_parsed``; persist it when both are needed.
    """
    parsed = parse_profile_pages(
        _profile_pages(roster, current, site), ["link", "roster_name", "country_id"]
    )
    return parsed.withColumn("name", F.coalesce("page_name", "roster_name"))


def extract_activity(roster: DataFrame, current: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Solved-task events of every extracted member, from its profile page."""
    return activity_from_parsed(extract_profiles(roster, current, site))
