"""Metrics by level, figures from stored summaries, similar names and metrics
of two streams, against plain loops over the same rows."""

from __future__ import annotations

import datetime as dt
import os
import unicodedata
from collections import Counter, defaultdict

import pytest

from solvestats import schemas
from solvestats.jobs import snapshot, streams
from solvestats.operators import metrics, namesakes
from solvestats.operators.members import snapshot_members
from solvestats.plans import summaries
from solvestats.sources.tables import read_table

from helpers import data_dir, normalise, spark_rows

METRICS = metrics.METRIC_COLUMNS


@pytest.fixture(scope="module")
def events(spark):
    return [r.asDict() for r in read_table(spark, data_dir("odd"), "event_snapshot").collect()]


def test_levels_add_up(spark, events):
    folder = data_dir("odd")
    got = [r.asDict() for r in snapshot.metrics_by_country_and_gender(spark, folder).collect()]
    overall = normalise((r["year"], *(r[m] for m in METRICS)) for r in got if r["level"] == "all")
    assert overall == normalise(spark_rows(snapshot.yearly_metrics(spark, folder).select("year", *METRICS)))

    members = {r.link: r for r in snapshot_members(read_table(spark, folder, "profile_snapshot")).collect()}
    place = {link: (m.country_id, m.gender if m.signup_year else "unknown") for link, m in members.items()}
    want = defaultdict(Counter)
    groups = {"all": lambda c, g: (None, None), "country": lambda c, g: (c, None), "gender": lambda c, g: (None, g), "country_gender": lambda c, g: (c, g)}
    found = {(level, *of(*at)) for level, of in groups.items() for at in [*place.values(), *(place.get(e["link"], (None, "unknown")) for e in events)]}
    for level, of in groups.items():
        for link, member in members.items():
            want[(level, *of(*place[link]), member.signup_year)]["signups_per_year"] += 1
        for e in events:
            own = want[(level, *of(*place.get(e["link"], (None, "unknown"))), e["year"])]
            own["points_gained_per_year"] += e["points"]
            own["exercises_completed_per_year" if e["event_type"] == "exercise" else "problems_solved_per_year"] += 1
    years = {r["year"] for r in got}
    assert len(got) == len(found) * len(years)
    totals = Counter()
    for r in sorted(got, key=lambda r: r["year"]):
        key = (r["level"], r["country_id"], r["gender"])
        for per_year, running in zip(metrics.PER_YEAR_METRICS, metrics.RUNNING_METRICS):
            assert r[per_year] == want[(*key, r["year"])][per_year]
            totals[(*key, running)] += r[per_year]
            assert r[running] == totals[(*key, running)]


def test_points_of_periods(spark, events):
    got = {r.period: r for r in snapshot.daily_points_distribution(spark, data_dir("odd")).collect()}
    days = Counter()
    for e in events:
        days[(e["link"], e["event_dt"].date())] += e["points"]
    values = defaultdict(list)
    for (_, day), points in days.items():
        for period in (f"{day:%Y-%m}", f"{day:%Y}", "all"):
            values[period].append(points)
    assert set(got) == set(values)
    for period, own in values.items():
        own.sort()
        row, n = got[period], len(own)
        assert (row.member_days, row.max_points) == (n, own[-1]) and abs(row.mean_points - sum(own) / n) < 1e-9
        for p, value in ((0.5, row.median_points), (0.9, row.p90_points)):
            off = min(abs(i - p * (n - 1)) for i, v in enumerate(own) if v == value)
            assert off < 1 or off <= 0.01 * n, (period, p, value)


def test_members_of_trailing_years(spark, events):
    got = snapshot.active_members_trailing_year(spark, data_dir("odd")).orderBy("month").collect()
    active, rows = defaultdict(set), Counter()
    for e in events:
        month = e["event_dt"].year * 12 + e["event_dt"].month - 1
        active[month].add(e["link"])
        rows[month] += 1
    months = range(min(active), max(active) + 1)
    assert [r.month for r in got] == [dt.date(m // 12, m % 12 + 1, 1) for m in months]
    for r, month in zip(got, months):
        year = range(month - 11, month + 1)
        for estimate, exact in ((r.active_month, len(active[month])), (r.active_12_months, len(set().union(*(active[m] for m in year))))):
            assert abs(estimate - exact) <= 0.05 * exact
        assert r.events_12_months == sum(rows[m] for m in year)


def test_late_events_renew_their_summaries_only(spark, scratch):
    # Made-up events: a gap of over a year, then a late one in the first month.
    def event(link, day, points):
        return ("n", link, dt.datetime.combine(day, dt.time()), day.year, points, "exercise")

    first = [event("a", dt.date(2020, 1, 5), 4), event("b", dt.date(2020, 1, 5), 6), event("a", dt.date(2022, 3, 1), 1)]
    late = [event("c", dt.date(2020, 1, 5), 9)]
    before, new, every = (spark.createDataFrame(rows, schemas.EVENT_SNAPSHOT) for rows in (first, late, first + late))
    days = summaries.daily_points_table(os.path.join(scratch, "days"))
    months = summaries.monthly_members_table(os.path.join(scratch, "months"))
    summaries.summarise_days(before, days, 0)
    summaries.summarise_months(before, months, 0)
    summaries.summarise_days(every, days, 1, late=new)
    summaries.summarise_months(every, months, 1, late=new)
    assert days.rows(spark).filter("batch_id = 1").count() == months.rows(spark).filter("batch_id = 1").count() == 1
    got = {r.period: (r.member_days, r.median_points, r.max_points) for r in summaries.points_by_period(days.read(spark)).collect()}
    assert got["2020"] == got["2020-01"] == (3, 6, 9) and got["2022"] == (1, 1, 1) and got["all"][0] == 4
    trailing = {r.month: tuple(r)[1:] for r in summaries.trailing_year(months.read(spark)).collect()}
    assert len(trailing) == 27
    assert trailing[dt.date(2020, 1, 1)] == (3, 3, 3) and trailing[dt.date(2020, 12, 1)] == (0, 3, 3)
    assert trailing[dt.date(2021, 1, 1)] == (0, 0, 0) and trailing[dt.date(2022, 3, 1)] == (1, 1, 1)
    assert summaries.trailing_year(months.read(spark).limit(0)).count() == 0


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) < len(b):
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))
    off = [i for i in range(len(a)) if a[i] != b[i]]
    return len(off) == 1 or len(off) == 2 and off[1] == off[0] + 1 and a[off[0]] == b[off[1]] and a[off[1]] == b[off[0]]


def _plain(name: str) -> str:
    return " ".join("".join(c for c in unicodedata.normalize("NFD", name.lower()) if unicodedata.category(c) != "Mn").split())


def _namesakes(rows: list[tuple]) -> list[tuple]:
    spelt, links = defaultdict(set), defaultdict(set)
    for name, link in rows:
        spelt[_plain(name)].add(name)
        links[_plain(name)].add(link)
    found = [(f, f, 0, len(links[f])) for f in spelt if len(spelt[f]) > 1]
    found += [(a, b, 1, len(links[a] | links[b])) for a in spelt for b in spelt if a < b and _one_edit(a, b)]
    return [f for f in found if f[3] > 1]


def test_similar_names_equal_a_full_comparison(spark):
    stored = [(r.name, r.link) for r in read_table(spark, data_dir("odd"), "profile_snapshot").collect()]
    made_up = [(name, f"l{i % 17}") for i, name in enumerate(
        ["Ana", "ana", "Àna", "Anna", "Aan", "An", "a", "b", "", "ab", "ba", "aab", "aba", " Ana  Bo ", "Ana Bo", "Ana Bo", "Ana Bp",
         "AnaBo", "é", "é", "x" * 300, "x" * 299, "xy" * 9, "yx" + "xy" * 8, "🙂a", "🙂b", "Ana"])]
    for rows in (stored, made_up):
        profiles = spark.createDataFrame(rows, "name string, link string")
        assert normalise(spark_rows(namesakes.likely_namesakes(profiles))) == normalise(_namesakes(rows))
