"""Physical-plan checks: analytics stay in the JVM, no query pairs rows with a
nested-loop or Cartesian join, top-n keeps n rows per group before the
shuffle, and filters reach the Parquet scan."""

from __future__ import annotations

import re

import pytest

from solvestats.jobs import cells, snapshot
from solvestats.operators.listings import missing_profile_pages
from solvestats.sources.pages import current_pages_of, damaged_pages, failed_fetches
from solvestats.sources.tables import read_table

from helpers import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "PythonUDF")
PAIRING_NODES = ("NestedLoopJoin", "CartesianProduct")

SNAPSHOT_QUERIES = [
    "signups_per_year", "activity_per_year", "yearly_metrics", "yearly_metrics_range",
    "yearly_metrics_by_gender", "yearly_metrics_by_gender_with_unknown", "gender_share",
    "metric_series_by_gender", "yearly_metrics_by_country", "report_summary",
    "report_summary_by_country", "leader_by_year", "leader_by_year_gender", "top_n_by_year",
    "top_n_by_year_gender", "top_n_by_year_by_link", "top_n_by_year_country", "podium",
    "podium_by_gender", "podium_points", "podium_side_by_side", "member_cumulative_points",
    "approx_points_distribution", "member_points_by_country_year", "member_yearly_points",
    "member_activity_summary", "active_members_per_year", "approx_active_members_per_year",
    "attach_gender", "counters_vs_events", "namesake_accounts", "events_without_member",
    "events_before_signup", "undated_members", "signup_gender_counts",
]
CELL_QUERIES = ["clean_counters", "extract_signup", "clean_members", "parse_activity_dates",
                "score_activity", "dedup_activity", "clean_activity", "yearly_metrics_from_cells"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", SNAPSHOT_QUERIES + CELL_QUERIES)
def test_jvm_only_and_no_pairing_joins(spark, name):
    module = snapshot if hasattr(snapshot, name) else cells
    plan = plan_of(getattr(module, name)(spark, data_dir("sf0.001")))
    for node in PYTHON_NODES + PAIRING_NODES:
        assert node not in plan, f"{name} plans {node}"


@pytest.mark.parametrize("name", ["top_n_by_year", "top_n_by_year_gender", "top_n_by_year_country"])
def test_top_n_limits_before_shuffle(spark, name):
    df = getattr(snapshot, name)(spark, data_dir("sf0.001"))
    df.collect()
    plan = plan_of(df)
    assert plan.count("WindowGroupLimit") >= 2, plan


def test_year_filter_reaches_scan(spark):
    df = snapshot.activity_per_year(spark, data_dir("sf0.001")).filter("year >= 2020")
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(year), GreaterThanOrEqual(year,2020)]" in plan


def test_scan_reads_only_needed_columns(spark):
    plan = plan_of(snapshot.active_members_per_year(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<link:string,year:int>" in plan


def test_fetch_checks_shuffle_no_html(spark):
    fetches = read_table(spark, data_dir("sf0.001"), "site_pages")
    roster = spark.createDataFrame([], "link string, name string, country_id long")
    for df in (failed_fetches(fetches), damaged_pages(fetches), missing_profile_pages(roster, fetches)):
        plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
        moved = re.findall(r"^\(\d+\) (?:Exchange|Sort)\b[^\n]*\nInput[^\n]*", plan, re.M)
        assert moved and not any("html#" in step for step in moved), plan


def test_extraction_shuffles_only_wanted_pages(spark):
    fetches = read_table(spark, data_dir("sf0.001"), "site_pages")
    some = fetches.filter("url LIKE '%/users/%'").select("url").distinct().limit(5)
    pages = current_pages_of(fetches, some, 4)
    assert pages.count() <= 5
    plan = spark._jvm.PythonSQLUtils.explainString(pages._jdf.queryExecution(), "formatted")
    # Steps are numbered from the scans up.
    joined = min(int(n) for n in re.findall(r"^\((\d+)\) BroadcastHashJoin", plan, re.M))
    moved = [int(n) for n, columns in re.findall(r"^\((\d+)\) Exchange\nInput[^\n]*: (\[[^\n]*\])", plan, re.M) if "html#" in columns]
    assert moved and joined < min(moved), plan
