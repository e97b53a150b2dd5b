"""Cleaning jobs: raw cell texts of profile pages into typed members and events.

Every rule is a native column expression (regular expressions, ``try_cast``,
``try_to_date``), so a malformed value gives a null or a zero instead of
failing the job, and no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solvestats.config import DEFAULT_SITE, SiteConfig
from solvestats.functions import activity_date, digits_to_long, first_digit_run
from solvestats.functions import signup_date_and_gender
from solvestats.functions.dates import french_date
from solvestats.operators.members import pick_per_key

# Label markers of a problem (as opposed to an exercise), with the precomposed
# "è" the site uses; anything else, contests included, counts as an exercise.
PROBLEM_MARKERS = ("Problème #", "Problème#")

# Resolution rows are duplicates when they agree on link, raw date, points and
# this many leading code points of the label.
LABEL_KEY_LENGTH = 80


def clean_counters(fields: DataFrame) -> DataFrame:
    """Score and solved counters as numbers (digits only; none gives 0)."""
    return fields.select(
        "link",
        digits_to_long(F.col("score_raw")).alias("score"),
        digits_to_long(F.col("exercises_raw")).alias("exercises_completed"),
        digits_to_long(F.col("problems_raw")).alias("problems_solved"),
    )


def extract_signup(fields: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Signup date and grammatical gender from each signup sentence."""
    date, gender = signup_date_and_gender(F.col("signup_text"), site.site_name)
    return fields.select("link", date.alias("signup_date"), gender.alias("gender"))


def clean_members(fields: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """One typed member per link from raw profile fields.

    Of a link's rows, the one with the greatest cleaned score wins, then the
    greatest exercise and problem counters (nulls lowest), then the smallest
    name, then the smallest signup text (nulls last); its own values are kept.
    """
    date, gender = signup_date_and_gender(F.col("signup_text"), site.site_name)
    typed = fields.select(
        "link",
        "name",
        digits_to_long(F.col("score_raw")).alias("score"),
        digits_to_long(F.col("exercises_raw")).alias("exercises_completed"),
        digits_to_long(F.col("problems_raw")).alias("problems_solved"),
        date.alias("signup_date"),
        gender.alias("gender"),
        "signup_text",
    )

    def desc_nulls_low(c: str) -> list:
        return [F.col(c).isNull(), -F.col(c)]

    order = [
        *desc_nulls_low("score"),
        *desc_nulls_low("exercises_completed"),
        *desc_nulls_low("problems_solved"),
        F.col("name").isNull(),
        F.col("name"),
        F.col("signup_text").isNull(),
        F.col("signup_text"),
    ]
    return pick_per_key(typed, ["link"], order).select(
        "link", "name", "score", "exercises_completed", "problems_solved", "signup_date", "gender"
    )


def activity_points(points_raw) -> F.Column:
    """Points of a resolution row: first digit run when the cell has ``+``, else 0."""
    return F.when(
        F.coalesce(points_raw.contains("+"), F.lit(False)),
        F.coalesce(first_digit_run(points_raw), F.lit(0).cast("long")),
    ).otherwise(F.lit(0).cast("long"))


def activity_type(label) -> F.Column:
    """``problem`` when the label holds a problem marker, else ``exercise``."""
    is_problem = F.lit(False)
    for marker in PROBLEM_MARKERS:
        is_problem = is_problem | F.coalesce(label.contains(marker), F.lit(False))
    return F.when(is_problem, "problem").otherwise("exercise")


def parse_activity_dates(cells: DataFrame) -> DataFrame:
    """Day and year of each resolution row; rows without a valid date dropped."""
    dated = cells.select("link", "pos", activity_date(F.col("date_raw")).alias("event_date"))
    return dated.filter(F.col("event_date").isNotNull()).select(
        "link", "pos", "event_date", F.year("event_date").cast("int").alias("year")
    )


def score_activity(cells: DataFrame) -> DataFrame:
    """Points and task type of each resolution row."""
    return cells.select(
        "link",
        "pos",
        activity_points(F.col("points_raw")).alias("points"),
        activity_type(F.col("label")).alias("event_type"),
    )


def dedup_activity(cells: DataFrame) -> DataFrame:
    """Drop resolution rows a page shows twice.

    Duplicates share link, raw date, points as read and the first 80 code
    points of the label (nulls equal); the smallest ``pos``, then the smallest
    label, is kept.  Rows differing only in time of day are different solves.
    """
    keyed = cells.withColumn("_label_key", F.substring("label", 1, LABEL_KEY_LENGTH)).withColumn(
        "_points", activity_points(F.col("points_raw"))
    )
    kept = pick_per_key(
        keyed,
        ["link", "date_raw", "_label_key", "_points"],
        [F.col("pos").isNull(), F.col("pos"), F.col("label").isNull(), F.col("label")],
    )
    return kept.select(*cells.columns)


def clean_activity(cells: DataFrame) -> DataFrame:
    """Typed solved-task events from raw resolution rows.

    Duplicates are removed first (the date text is part of the duplicate key,
    so a group's rows are all valid or all invalid), then dates, points and
    types are read.  Identical output rows are distinct solves and are kept.
    """
    kept = dedup_activity(cells)
    date = activity_date(F.col("date_raw"))
    return (
        kept.withColumn("event_date", date)
        .filter(F.col("event_date").isNotNull())
        .select(
            "name",
            "link",
            "event_date",
            F.year("event_date").cast("int").alias("year"),
            activity_points(F.col("points_raw")).alias("points"),
            activity_type(F.col("label")).alias("event_type"),
        )
    )


def clean_page_activity(pages: DataFrame) -> DataFrame:
    """``clean_activity`` for the ``resolutions`` of pages, with one page per link.

    Duplicates then stand on one page, so each page is cleaned where it is read
    and no event is shuffled.
    """
    def typed(r):
        # In the order of ``dedup_activity``: what duplicates share, then what is kept.
        return F.struct(
            r["date_raw"].alias("date_raw"), F.substring(r["label"], 1, LABEL_KEY_LENGTH).alias("label_key"),
            activity_points(r["points_raw"]).alias("points"), r["pos"].isNull().alias("no_pos"), r["pos"].alias("pos"),
            r["label"].isNull().alias("no_label"), r["label"].alias("label"), activity_date(r["date_raw"]).alias("event_date"))

    def with_previous(rows):
        return F.zip_with(rows, F.concat(F.array(F.lit(None)), rows),
                          lambda row, previous: F.struct(row.alias("row"), previous.alias("previous")))

    # As the one element of an array, a page's sorted rows are worked out once for both uses.
    ordered = F.array(F.sort_array(F.transform("resolutions", typed)))
    row, previous = F.col("pair.row"), F.col("pair.previous")
    repeated = F.lit(True)
    for c in ("date_raw", "label_key", "points"):
        repeated = repeated & row[c].eqNullSafe(previous[c])
    return (
        pages.select("name", "link", F.explode(F.transform(ordered, with_previous)[0]).alias("pair"))
        .filter(row["event_date"].isNotNull() & (previous.isNull() | ~repeated))
        .select(
            "name",
            "link",
            row["event_date"].alias("event_date"),
            F.year(row["event_date"]).cast("int").alias("year"),
            row["points"].alias("points"),
            activity_type(row["label"]).alias("event_type"),
        )
    )


def french_dates(fields: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """The date text of each signup sentence, and the date it names.

    The text follows the first ``sur <site> le`` or ``sur <site> en`` and ends
    before the next full stop.
    """
    sentence = rf"(?s)sur \Q{site.site_name}\E (?:le|en)([^.]*)"
    found = F.when(F.col("signup_text").rlike(sentence), F.regexp_extract("signup_text", sentence, 1))
    text = F.regexp_replace(found, r"(?U)^\s+|\s+\z", "")
    return fields.select("link", text.alias("date_text"), french_date(text).alias("parsed_date"))


def task_popularity(cells: DataFrame) -> DataFrame:
    """Per task label: solves, solvers, points, and first and last solve.

    Counts the rows that ``clean_activity`` keeps.
    """
    solved = dedup_activity(cells).select(
        "label", "link", activity_points(F.col("points_raw")).alias("points"),
        activity_date(F.col("date_raw")).alias("day")).filter("day IS NOT NULL")
    per_member = solved.groupBy("label", "link").agg(
        F.count(F.lit(1)).alias("solves"), F.sum("points").alias("points"),
        F.min("day").alias("first_solved"), F.max("day").alias("last_solved"))
    return per_member.groupBy("label").agg(
        F.sum("solves").alias("solves"), F.count(F.lit(1)).alias("solvers"), F.sum("points").alias("points"),
        F.min("first_solved").alias("first_solved"), F.max("last_solved").alias("last_solved"),
    ).select("label", activity_type(F.col("label")).alias("event_type"), "solves", "solvers", "points",
             "first_solved", "last_solved")
