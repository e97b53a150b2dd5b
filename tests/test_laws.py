"""Laws that hold between queries, checked on stored data sets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from solvestats.jobs import cells, pages, snapshot
from solvestats.operators import metrics
from solvestats.operators.members import snapshot_members
from solvestats.sources.tables import read_table

from helpers import data_dir

SETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", SETS)
def test_yearly_metrics_running_totals_and_years(spark, dataset):
    rows = snapshot.yearly_metrics(spark, data_dir(dataset)).orderBy("year").collect()
    years = [r.year for r in rows]
    assert years == list(range(years[0], years[-1] + 1))
    last = rows[-1]
    for per, cum in [("signups_per_year", "cumulative_accounts_eoy"),
                     ("points_gained_per_year", "cumulative_points_eoy"),
                     ("exercises_completed_per_year", "cumulative_exercises_eoy"),
                     ("problems_solved_per_year", "cumulative_problems_eoy")]:
        assert last[cum] == sum(r[per] for r in rows)


@pytest.mark.parametrize("dataset", SETS)
def test_signups_sum_to_dated_links(spark, dataset):
    folder = data_dir(dataset)
    total = sum(r.signups for r in snapshot.signups_per_year(spark, folder).collect())
    by_gender = sum(r.members for r in snapshot.signup_gender_counts(spark, folder).collect())
    dated = snapshot_members(read_table(spark, folder, "profile_snapshot")).filter(
        F.col("signup_year").isNotNull()).count()
    assert total == by_gender == dated


@pytest.mark.parametrize("dataset", SETS)
def test_leader_is_rank_one(spark, dataset):
    folder = data_dir(dataset)
    top = {(r.year, r.name, r.points_gained)
           for r in snapshot.top_n_by_year(spark, folder).filter("rank = 1").collect()}
    lead = {tuple(r) for r in snapshot.leader_by_year(spark, folder).collect()}
    assert top == lead


@pytest.mark.parametrize("dataset", SETS)
def test_gender_shares_sum_to_100(spark, dataset):
    sums = snapshot.gender_share(spark, data_dir(dataset)).groupBy("metric").agg(
        F.sum("share_pct").alias("s")).collect()
    assert sums and all(abs(r.s - 100.0) < 1e-9 for r in sums)


@pytest.mark.parametrize("dataset", SETS)
def test_breakdown_with_unknown_sums_to_yearly(spark, dataset):
    folder = data_dir(dataset)
    long = snapshot.yearly_metrics_by_gender_with_unknown(spark, folder)
    per_year = {(r.year, r.metric): r.v for r in long.groupBy("year", "metric").agg(
        F.sum("value").alias("v")).collect()}
    for r in snapshot.yearly_metrics(spark, folder).collect():
        if (r.year, "points_gained_per_year") in per_year:
            assert per_year[(r.year, "points_gained_per_year")] == r.points_gained_per_year
            assert per_year[(r.year, "exercises_completed_per_year")] == r.exercises_completed_per_year
            assert per_year[(r.year, "problems_solved_per_year")] == r.problems_solved_per_year


@pytest.mark.parametrize("dataset", SETS)
def test_member_points_sum_to_activity(spark, dataset):
    folder = data_dir(dataset)
    per_member = {r.year: r.p for r in snapshot.member_yearly_points(spark, folder)
                  .groupBy("year").agg(F.sum("points").alias("p")).collect()}
    per_year = {r.year: r.points_gained for r in snapshot.activity_per_year(spark, folder).collect()}
    assert per_member == per_year


@pytest.mark.parametrize("dataset", SETS)
def test_country_signups_sum_to_yearly(spark, dataset):
    folder = data_dir(dataset)
    by_country = {r.year: r.s for r in snapshot.yearly_metrics_by_country(spark, folder)
                  .groupBy("year").agg(F.sum("signups_per_year").alias("s")).collect()}
    for r in snapshot.yearly_metrics(spark, folder).collect():
        assert by_country.get(r.year, 0) == r.signups_per_year


@pytest.mark.parametrize("dataset", SETS)
def test_validation_partitions_the_input(spark, dataset):
    folder = data_dir(dataset)
    valid = snapshot.validate_event_snapshot(spark, folder).count()
    bad = read_table(spark, folder, "event_snapshot").filter(
        ~(F.col("link").isNotNull() & F.col("event_dt").isNotNull()
          & (F.col("year") == F.year("event_dt")) & (F.col("points") >= 0)
          & F.col("event_type").isin("exercise", "problem"))
        | F.col("year").isNull() | F.col("points").isNull() | F.col("event_type").isNull()).count()
    assert valid + bad == read_table(spark, folder, "event_snapshot").count()


def test_repartitioning_changes_nothing(spark):
    folder = data_dir("sf0.01")
    members = snapshot_members(read_table(spark, folder, "profile_snapshot"))
    events = read_table(spark, folder, "event_snapshot")
    base = sorted(metrics.yearly_metrics(members, events).collect())
    shuffled = sorted(metrics.yearly_metrics(members.repartition(7), events.repartition(13, "year"))
                      .collect())
    assert base == shuffled


@pytest.mark.parametrize("dataset", SETS)
def test_listing_coverage_bounds(spark, dataset):
    for r in pages.listing_page_coverage(spark, data_dir(dataset)).collect():
        assert 0 <= r.stored_pages <= r.expected_pages
        assert r.missing_pages == r.expected_pages - r.stored_pages


@pytest.mark.parametrize("dataset", SETS)
def test_clean_activity_bounded_by_distinct_keys(spark, dataset):
    folder = data_dir(dataset)
    out = {r.link: r.n for r in cells.clean_activity(spark, folder).groupBy("link").agg(
        F.count("*").alias("n")).collect()}
    raw = read_table(spark, folder, "resolution_cells")
    keys = {r.link: r.n for r in raw.select(
        "link", "date_raw", F.substring("label", 1, 80).alias("l"), "points_raw").distinct()
        .groupBy("link").agg(F.count("*").alias("n")).collect()}
    assert all(n <= keys[link] for link, n in out.items())


@pytest.mark.parametrize("dataset", SETS)
def test_approximate_quartiles_are_close_in_rank(spark, dataset):
    folder = data_dir(dataset)
    values: dict[int, list[int]] = {}
    for r in snapshot.member_cumulative_points(spark, folder).collect():
        values.setdefault(r.year, []).append(r.cumulative_points_eoy)
    approx = {r.year: r for r in snapshot.approx_points_distribution(spark, folder).collect()}
    assert set(approx) == set(values)
    for year, vals in values.items():
        vals.sort()
        n = len(vals)
        row = approx[year]
        assert (row.members, row.max_points) == (n, vals[-1])
        assert row.mean == pytest.approx(sum(vals) / n)
        assert row.q1 <= row.median <= row.q3 <= row.max_points
        for p, q in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert q in vals
            target = p * (n - 1)
            ranks = [i for i, v in enumerate(vals) if v == q]
            # Ranks are whole numbers and the target is not, so small years
            # get one rank of slack; larger ones 1% of their members.
            assert min(abs(i - target) for i in ranks) <= max(1.0, 0.01 * n)


@pytest.mark.parametrize("dataset", SETS)
def test_approximate_active_members_within_5_percent(spark, dataset):
    folder = data_dir(dataset)
    exact = {r.year: (r.active_members, r.events)
             for r in snapshot.active_members_per_year(spark, folder).collect()}
    approx = {r.year: (r.active_members, r.events)
              for r in snapshot.approx_active_members_per_year(spark, folder).collect()}
    assert set(exact) == set(approx)
    for year, (n, events) in exact.items():
        assert approx[year][1] == events
        assert abs(approx[year][0] - n) <= 0.05 * n
