"""Dates as the site displays them, and as saved report tables store them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from solvestats.config import FRENCH_MONTHS


def _valid_ymd(year: Column, month: Column, day: Column) -> Column:
    """The date y-m-d, or null when it names no calendar day (31 February)."""
    text = F.concat_ws("-", year.cast("string"), month.cast("string"), day.cast("string"))
    return F.when(year >= 1, F.try_to_date(text, "y-M-d"))


def signup_year_from_string(signup_date: Column) -> Column:
    """Signup year of a saved ``MM/DD/YYYY`` string.

    The third part as an integer when the text splits on ``/`` into exactly
    three parts and the third is all ASCII digits, else null.  Month and day
    are not checked: ``'99/99/2021'`` gives 2021, ``'2021-02-03'`` gives null.
    """
    parts = F.split(signup_date, "/", -1)
    third = F.try_element_at(parts, F.lit(3))
    return F.when((F.size(parts) == 3) & third.rlike(r"^[0-9]+\z"), third.try_cast("int"))


def mdy_date(signup_date: Column) -> Column:
    """A saved ``MM/DD/YYYY`` string as a DATE; null unless it names a real day."""
    return F.when(
        signup_date.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"),
        F.try_to_date(signup_date, "MM/dd/yyyy"),
    )


def french_month_number(word: Column) -> Column:
    """1-12 for a French month name (case ignored, accents required), else null."""
    months = F.create_map(
        *[x for i, m in enumerate(FRENCH_MONTHS, start=1) for x in (F.lit(m), F.lit(i))]
    )
    return F.try_element_at(months, F.lower(word))


def french_date(text: Column) -> Column:
    """Parse ``'3 février 2021'``, or ``'août 2022'`` as the first of the month.

    Anything else (other word counts, unknown months, impossible days such as
    31 février, ``1er``) gives null rather than an error, so one bad value
    never fails a job.
    """
    parts = F.split(F.regexp_replace(text, r"(?U)^\s+|\s+\z", ""), r"(?U)\s+", -1)
    n = F.size(parts)
    day = F.when(n == 3, F.try_element_at(parts, F.lit(1))).when(n == 2, F.lit("1"))
    month = F.when(n == 3, F.try_element_at(parts, F.lit(2))).when(
        n == 2, F.try_element_at(parts, F.lit(1))
    )
    year = F.when(n.isin(2, 3), F.try_element_at(parts, F.lit(-1)))
    ok = day.rlike(r"^[0-9]+\z") & year.rlike(r"^[0-9]+\z") & (year.try_cast("int") <= 9999)
    return F.when(
        ok, _valid_ymd(year.try_cast("int"), french_month_number(month), day.try_cast("int"))
    )


# A resolution date: day/month/year at the start (after white space), where the
# year has four digits if present, else two meaning 2000 + yy.  The time of day
# and anything else after it are ignored.
_ACTIVITY_DATE = r"(?U)^\s*([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})"


def activity_date(date_raw: Column) -> Column:
    """Day of a resolution row (``'4/11/23 08h15'`` -> 2023-11-04), else null."""
    matched = date_raw.rlike(_ACTIVITY_DATE)
    day = F.regexp_extract(date_raw, _ACTIVITY_DATE, 1).try_cast("int")
    month = F.regexp_extract(date_raw, _ACTIVITY_DATE, 2).try_cast("int")
    y = F.regexp_extract(date_raw, _ACTIVITY_DATE, 3)
    year = F.when(F.length(y) == 2, y.try_cast("int") + 2000).otherwise(y.try_cast("int"))
    return F.when(matched, _valid_ymd(year, month, day))
