"""Column expressions shared by the jobs.

Everything here returns a ``Column`` built from native Spark functions, so the
parsing of numbers, dates and sentences stays inside whole-stage codegen and
runs on every executor without Python workers.
"""

from solvestats.functions.numbers import digits_to_long, first_digit_run
from solvestats.functions.dates import (
    activity_date,
    french_date,
    mdy_date,
    signup_year_from_string,
)
from solvestats.functions.text import signup_date_and_gender, code_point_length

__all__ = [
    "digits_to_long",
    "first_digit_run",
    "activity_date",
    "french_date",
    "mdy_date",
    "signup_year_from_string",
    "signup_date_and_gender",
    "code_point_length",
]
