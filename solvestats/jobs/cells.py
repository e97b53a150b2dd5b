"""Queries over cell texts extracted from profile pages
(``profile_fields``, ``resolution_cells``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from solvestats.config import AS_OF_YEAR, DEFAULT_SITE
from solvestats.operators import clean, metrics
from solvestats.operators.members import with_signup_year_from_date
from solvestats.sources.tables import read_table


def _fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "profile_fields")


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "resolution_cells")


def clean_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_counters(_fields(spark, data_dir))


def extract_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.extract_signup(_fields(spark, data_dir), DEFAULT_SITE)


def clean_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_members(_fields(spark, data_dir), DEFAULT_SITE)


def parse_activity_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.parse_activity_dates(_cells(spark, data_dir))


def score_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.score_activity(_cells(spark, data_dir))


def dedup_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.dedup_activity(_cells(spark, data_dir))


def clean_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_activity(_cells(spark, data_dir))


def yearly_metrics_from_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship yearly metrics from raw profile fields and resolution cells."""
    members = with_signup_year_from_date(clean_members(spark, data_dir))
    return metrics.yearly_metrics(members, clean_activity(spark, data_dir), AS_OF_YEAR)


def parse_french_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.french_dates(_fields(spark, data_dir), DEFAULT_SITE)


def task_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.task_popularity(_cells(spark, data_dir))
