"""Hand-worked cases on a tiny report: a gap year, a tie, namesakes, an undated
member, a member without events, an event without a member, an event before
signup and two identical events.  Names and links are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from solvestats.operators import leaderboards, metrics
from solvestats.operators.members import attach_gender

MEMBERS = [
    ("u1", "Ana", 2020, "female"),
    ("u2", "Bo", 2020, "male"),
    ("u3", "Bo", 2022, "male"),
    ("u4", "Cy", None, "female"),
    ("u5", "Di", 2022, "female"),
]
EVENTS = [
    ("u1", "Ana", 2020, 3, "exercise"),
    ("u1", "Ana", 2020, 3, "exercise"),
    ("u2", "Bo", 2020, 6, "exercise"),
    ("u3", "Bo", 2020, 0, "exercise"),
    ("u1", "Ana", 2022, 40, "problem"),
    ("u2", "Bo", 2022, 30, "problem"),
    ("u3", "Bo", 2022, 15, "problem"),
    ("u4", "Cy", 2022, 9, "exercise"),
    ("u9", "Ed", 2022, 12, "exercise"),
]


@pytest.fixture()
def members(spark):
    return spark.createDataFrame(
        MEMBERS, "link string, name string, signup_year int, gender string"
    )


@pytest.fixture()
def events(spark):
    return spark.createDataFrame(
        EVENTS, "link string, name string, year int, points bigint, event_type string"
    )


def test_yearly_metrics(members, events):
    rows = metrics.yearly_metrics(members, events, as_of_year=2023).orderBy("year").collect()
    assert [tuple(r) for r in rows] == [
        (2020, 2, 2, 12, 12, 4, 4, 0, 0),
        (2021, 0, 2, 0, 12, 0, 4, 0, 0),
        (2022, 2, 4, 106, 118, 2, 6, 3, 3),
        (2023, 0, 4, 0, 118, 0, 6, 0, 3),
    ]


def test_yearly_metrics_no_members(spark, members, events):
    assert metrics.yearly_metrics(members.limit(0), events, 2023).count() == 0


def test_yearly_metrics_undated_members_use_as_of_year(members, events):
    undated = members.withColumn("signup_year", F.lit(None).cast("int"))
    years = [r.year for r in metrics.yearly_metrics(undated, events.limit(0), 2023).collect()]
    assert years == [2023]


def test_by_gender(members, events):
    long = metrics.yearly_metrics_by_gender(members, events)
    assert long.count() == 48
    pts = {
        r.gender: r.value
        for r in long.filter((F.col("year") == 2022) & (F.col("metric") == "cumulative_points_eoy"))
        .collect()
    }
    assert pts == {"female": 46, "male": 51}


def test_by_gender_without_events_has_only_account_metrics(members, events):
    long = metrics.yearly_metrics_by_gender(members, events.limit(0))
    assert {r.metric for r in long.select("metric").distinct().collect()} == {
        "signups_per_year",
        "cumulative_accounts_eoy",
    }


def test_by_gender_with_unknown_keeps_every_event(members, events):
    long = metrics.yearly_metrics_by_gender(members, events, keep_unknown=True)
    per_year = {
        r.year: r.s
        for r in long.filter(F.col("metric") == "points_gained_per_year")
        .groupBy("year").agg(F.sum("value").alias("s")).collect()
    }
    assert per_year == {2020: 12, 2021: 0, 2022: 106}


def test_gender_share(members, events):
    long = metrics.yearly_metrics_by_gender(members, events)
    share = {(r.metric, r.gender): r.share_pct for r in metrics.gender_share(long, 2022).collect()}
    assert share[("cumulative_accounts_eoy", "female")] == pytest.approx(50.0)
    assert share[("cumulative_points_eoy", "female")] == pytest.approx(100 * 46 / 97)
    assert share[("cumulative_points_eoy", "male")] == pytest.approx(100 * 51 / 97)


def test_leaders(members, events):
    leaders = {r.year: (r.name, r.points_gained)
               for r in leaderboards.leader(leaderboards.points_by(events, [])).collect()}
    assert leaders == {2020: ("Ana", 6), 2022: ("Bo", 45)}
    by_gender = {
        (r.year, r.gender): (r.name, r.points_gained)
        for r in leaderboards.leader(leaderboards.gendered_points(events, members), ["gender"])
        .collect()
    }
    assert by_gender[(2022, "female")] == ("Ana", 40)
    assert by_gender[(2022, "male")] == ("Bo", 45)
    assert by_gender[(2022, "unknown")] == ("Ed", 12)


def test_leader_equals_rank_one(members, events):
    points = leaderboards.points_by(events, [])
    top = leaderboards.top_n(points, 3).filter("rank = 1").select("year", "name", "points_gained")
    lead = leaderboards.leader(points)
    assert sorted(top.collect()) == sorted(lead.collect())


def test_podiums(members, events):
    top3 = leaderboards.top_n(leaderboards.points_by(events, []), 3)
    pod = {r.year: (r["1st"], r["2nd"], r["3rd"]) for r in leaderboards.podium(top3, 3).collect()}
    assert pod == {2020: ("Ana", "Bo", None), 2022: ("Bo", "Ana", "Ed")}
    top2 = leaderboards.top_n(leaderboards.gendered_points(events, members), 2, ["gender"])
    pod2 = {(r.year, r.gender): (r["1st"], r["2nd"])
            for r in leaderboards.podium(top2, 2, ["gender"]).collect()}
    assert pod2[(2022, "female")] == ("Ana", "Cy")
    assert pod2[(2022, "male")] == ("Bo", None)
    assert pod2[(2022, "unknown")] == ("Ed", None)
    side = {r.year: tuple(r)[1:] for r in leaderboards.podium_side_by_side(
        leaderboards.podium(top2, 2, ["gender"])).collect()}
    assert side[2022] == ("Bo", "—", "Ana", "Cy")


def test_gendered_points_empty_without_members(members, events):
    assert leaderboards.gendered_points(events, members.limit(0)).count() == 0


def test_attach_gender_keeps_row_count(members, events):
    out = attach_gender(events, members)
    assert out.count() == len(EVENTS)
    assert out.filter("link = 'u9'").first().gender == "unknown"


def test_metric_series_fills_gaps(spark):
    rows = [(2020, "female", "m", 1), (2021, "male", "m", 2)]
    long = spark.createDataFrame(rows, "year int, gender string, metric string, value bigint")
    got = {(r.year, r.gender): r.value
           for r in metrics.metric_series_by_gender(long, 2020, 2025).collect()}
    assert got == {(2020, "female"): 1, (2020, "male"): 0, (2021, "female"): 0, (2021, "male"): 2}


def test_podium_points_fills_pairs(spark):
    rows = [(2020, "female", "A", 5, 1), (2021, "male", "B", 7, 1), (2021, "male", "C", 3, 2)]
    top2 = spark.createDataFrame(rows, "year int, gender string, name string, points_gained bigint, rank int")
    got = {(r.year, r.gender): (r.rank1_points, r.rank2_points)
           for r in leaderboards.podium_points(top2, 2020, 2025).collect()}
    assert got == {(2020, "female"): (5, 0), (2020, "male"): (0, 0),
                   (2021, "female"): (0, 0), (2021, "male"): (7, 3)}


def test_yearly_metric_series_is_yearly_metrics_in_long_form(members, events):
    yearly = metrics.yearly_metrics(members, events, 2023)
    series = metrics.yearly_metric_series(yearly, 2021, 2022)
    got = {(r.metric, r.year): r.value for r in series.collect()}
    assert len(got) == 16
    assert got[("cumulative_points_eoy", 2021)] == 12
    assert got[("problems_solved_per_year", 2022)] == 3
