"""Declared schemas of every stored and derived table.

Inputs are always read with these schemas, so an empty or missing table keeps
its columns and types, and a schema drift in the files fails loudly at read
time instead of somewhere inside a job.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# ---- stored inputs -------------------------------------------------------

COUNTRIES = _s(("country_id", LongType()), ("country_name", StringType()))

SITE_PAGES = _s(
    ("url", StringType()),
    ("html", StringType()),
    ("status", IntegerType()),
    ("fetched_at", TimestampNTZType()),
)

PROFILE_FIELDS = _s(
    ("link", StringType()),
    ("name", StringType()),
    ("score_raw", StringType()),
    ("exercises_raw", StringType()),
    ("problems_raw", StringType()),
    ("signup_text", StringType()),
)

RESOLUTION_CELLS = _s(
    ("link", StringType()),
    ("name", StringType()),
    ("pos", IntegerType()),
    ("points_raw", StringType()),
    ("date_raw", StringType()),
    ("label", StringType()),
)

PROFILE_SNAPSHOT = _s(
    ("name", StringType()),
    ("link", StringType()),
    ("score", LongType()),
    ("exercises_completed", LongType()),
    ("problems_solved", LongType()),
    ("signup_date", StringType()),
    ("gender", StringType()),
    ("country_id", LongType()),
)

EVENT_SNAPSHOT = _s(
    ("name", StringType()),
    ("link", StringType()),
    ("event_dt", TimestampNTZType()),
    ("year", IntegerType()),
    ("points", LongType()),
    ("event_type", StringType()),
)

TABLE_SCHEMAS = {
    "countries": COUNTRIES,
    "site_pages": SITE_PAGES,
    "profile_fields": PROFILE_FIELDS,
    "resolution_cells": RESOLUTION_CELLS,
    "profile_snapshot": PROFILE_SNAPSHOT,
    "event_snapshot": EVENT_SNAPSHOT,
}

# ---- derived tables ------------------------------------------------------

CURRENT_PAGES = _s(
    ("url", StringType()), ("html", StringType()), ("fetched_at", TimestampNTZType())
)

MEMBERS = _s(
    ("name", StringType()),
    ("link", StringType()),
    ("score", LongType()),
    ("exercises_completed", LongType()),
    ("problems_solved", LongType()),
    ("signup_date", DateType()),
    ("gender", StringType()),
    ("country_id", LongType()),
)

ACTIVITY = _s(
    ("name", StringType()),
    ("link", StringType()),
    ("event_date", DateType()),
    ("year", IntegerType()),
    ("points", LongType()),
    ("event_type", StringType()),
)

# What the listing-page parser emits: raw strings and positions only.
LISTING_PARSE = StructType(
    [
        StructField("url", StringType()),
        StructField(
            "options",
            ArrayType(_s(("value", StringType()), ("text", StringType()))),
        ),
        StructField("pagination_hrefs", ArrayType(StringType())),
        StructField(
            "rows",
            ArrayType(
                _s(("pos", IntegerType()), ("name", StringType()), ("href", StringType()), ("score_raw", StringType()))
            ),
        ),
    ]
)

# What the profile-page parser emits: raw cell texts, unparsed.
PROFILE_PARSE = StructType(
    [
        StructField("url", StringType()),
        StructField("page_name", StringType()),
        StructField("score_raw", StringType()),
        StructField("exercises_raw", StringType()),
        StructField("problems_raw", StringType()),
        StructField("signup_text", StringType()),
        StructField(
            "resolutions",
            ArrayType(
                _s(
                    ("pos", IntegerType()),
                    ("points_raw", StringType()),
                    ("date_raw", StringType()),
                    ("label", StringType()),
                )
            ),
        ),
    ]
)

YEARLY_METRICS_FIELDS = [
    ("year", IntegerType()),
    ("signups_per_year", LongType()),
    ("cumulative_accounts_eoy", LongType()),
    ("points_gained_per_year", LongType()),
    ("cumulative_points_eoy", LongType()),
    ("exercises_completed_per_year", LongType()),
    ("cumulative_exercises_eoy", LongType()),
    ("problems_solved_per_year", LongType()),
    ("cumulative_problems_eoy", LongType()),
]
YEARLY_METRICS = _s(*YEARLY_METRICS_FIELDS)

YEARLY_BY_GENDER = _s(
    ("year", IntegerType()),
    ("gender", StringType()),
    ("metric", StringType()),
    ("value", LongType()),
)

DISTRIBUTION = _s(
    ("year", IntegerType()),
    ("members", LongType()),
    ("q1", DoubleType()),
    ("median", DoubleType()),
    ("q3", DoubleType()),
    ("mean", DoubleType()),
    ("lower_whisker", DoubleType()),
    ("upper_whisker", DoubleType()),
    ("outliers", LongType()),
    ("max_points", LongType()),
)

SUMMARY = _s(
    ("first_year", IntegerType()),
    ("members", LongType()),
    ("dated_members", LongType()),
    ("events", LongType()),
)

