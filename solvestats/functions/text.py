"""Reading the signup sentence of a profile, and other text measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from solvestats.functions.dates import french_date


def _signup_pattern(site_name: str, female: bool) -> str:
    # "s'est inscrite sur <site> le" (female) or "s'est inscrit" not followed
    # by "e" (male), optional white space, then "<day> <word> <4-digit year>".
    # (?U) makes \s and \d Unicode-aware, as in the page's own text; the
    # month word is letters, digits or underscore (combining marks excluded).
    verb = "inscrite" if female else "inscrit(?!e)"
    site = r"\Q" + site_name + r"\E"
    return rf"(?U)s'est {verb} sur {site} le\s*(\d{{1,2}} [\p{{L}}\p{{N}}_]+ \d{{4}})"


def signup_date_and_gender(text: Column, site_name: str) -> tuple[Column, Column]:
    """``(signup_date, gender)`` from a profile's signup sentence.

    A feminine sentence anywhere wins over a masculine one.  A sentence whose
    date is not a real French date keeps its gender with a null date.  Null
    text, ``1er``, month-only dates, other site names and a typographic
    apostrophe do not match: ``(null, 'unknown')``.
    """
    fem = _signup_pattern(site_name, True)
    masc = _signup_pattern(site_name, False)
    is_f = F.coalesce(text.rlike(fem), F.lit(False))
    is_m = F.coalesce(text.rlike(masc), F.lit(False))
    date_text = F.when(is_f, F.regexp_extract(text, fem, 1)).when(
        is_m, F.regexp_extract(text, masc, 1)
    )
    gender = F.when(is_f, "female").when(is_m, "male").otherwise("unknown")
    return french_date(date_text), gender


def code_point_length(text: Column) -> Column:
    """Length in Unicode code points (Spark counts characters, not UTF-16 units)."""
    return F.length(text).cast("long")
