"""Reading numbers out of displayed texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def digits_to_long(text: Column) -> Column:
    """Keep only the ASCII digits of ``text`` and read them in base 10.

    ``'1 234'`` gives 1234, ``'-5'`` gives 5 and ``'12/340'`` gives 12340: signs
    and separators vanish.  Null, empty or digit-free text gives 0; a digit
    string too large for a signed 64-bit integer gives null.
    """
    digits = F.regexp_replace(F.coalesce(text, F.lit("")), "[^0-9]", "")
    return F.when(digits == "", F.lit(0).cast("long")).otherwise(digits.try_cast("long"))


def first_digit_run(text: Column) -> Column:
    """The first run of ASCII digits in ``text`` as a long; null when none."""
    run = F.regexp_extract(text, "[0-9]+", 0)
    return F.when(run != "", run.try_cast("long"))
