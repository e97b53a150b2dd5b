"""The crawl plan, report changes, CSV export and checks of stored tables,
against plain loops over the tables they come from."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from solvestats.config import AS_OF_YEAR
from solvestats.jobs import cells, pages, reports, snapshot
from solvestats.operators.members import snapshot_members
from solvestats.plans import report as plan
from solvestats.sources.tables import read_table

from helpers import data_dir, normalise, spark_rows

FOLDER = data_dir("odd")


@pytest.fixture(scope="module")
def fetches(spark):
    return read_table(spark, FOLDER, "site_pages").collect()


@pytest.fixture(scope="module")
def roster(spark):
    return pages.extract_roster(spark, FOLDER).collect()


def _current(fetches) -> dict:
    out = {}
    for f in sorted((f for f in fetches if f.status == 200 and f.html is not None), key=lambda f: f.fetched_at):
        out[f.url] = f
    return out


def test_missing_profiles_and_listing_counts(spark, fetches, roster):
    current, tries = _current(fetches), defaultdict(list)
    for f in fetches:
        tries[f.url].append((f.fetched_at, f.status))
    want = [(m.link, m.name, m.country_id, len(tries[m.link]), max(tries[m.link])[1] if tries[m.link] else None)
            for m in roster if m.link not in current]
    assert want and normalise(spark_rows(pages.missing_profile_pages(spark, FOLDER))) == normalise(want)
    listed = Counter(m.country_id for m in roster)
    claimed = {r.country_id: r.country_count for r in pages.listing_sizes(spark, FOLDER).collect()}
    got = {r.country_id: (r.claimed, r.listed, r.difference) for r in pages.listing_count_check(spark, FOLDER).collect()}
    assert got == {c: (n, listed[c], n - listed[c]) for c, n in claimed.items()}


def test_crawl_plan(spark, fetches, roster):
    current, attempts = _current(fetches), Counter(f.url for f in fetches)
    base = "https://www.exerciseur.example/users?country={}&page={}&title=0"
    needed = {base.format(c.country_id, 1): (c.country_id, None) for c in read_table(spark, FOLDER, "countries").collect()}
    needed |= {u.url: (u.country_id, None) for u in pages.listing_urls(spark, FOLDER).collect()}
    # The listed score and the time of the listing, read with regular expressions.
    listed = {}
    for url in sorted((u.url for u in pages.listing_urls(spark, FOLDER).collect() if u.url in current),
                      key=lambda u: [int(n) for n in re.findall(r"=(\d+)", u)]):
        for row in re.findall(r"<tr>(.*?)</tr>", current[url].html, re.S):
            tds = re.findall(r"<td[^>]*>(.*?)(?=</td>|<td|$)", row, re.S)
            href = re.search(r'href="([^"]*)"', tds[1]) if len(tds) > 1 else None
            if href:
                link = href[1] if href[1].startswith("http") else "https://www.exerciseur.example" + href[1]
                digits = re.sub("[^0-9]", "", re.sub("<[^>]*>", "", tds[2])) if len(tds) > 2 else ""
                listed.setdefault(link, (int(digits) if digits else None, current[url].fetched_at))
    scores = {m.link: m.score for m in pages.extract_members(spark, FOLDER).collect()}
    needed |= {m.link: (m.country_id, listed.get(m.link)) for m in roster if m.link not in needed}
    want = []
    for url, (country, seen) in needed.items():
        reason = None
        if url not in current:
            reason = "missing"
        elif not current[url].html.rstrip().lower().endswith("</html>"):
            reason = "damaged"
        elif seen and seen[0] is not None and seen[1] > current[url].fetched_at and seen[0] != scores[url]:
            reason = "changed"
        if reason:
            want.append((url, country, reason, attempts[url]))
    assert {r[2] for r in want} == {"missing", "damaged", "changed"}
    assert normalise(spark_rows(pages.crawl_plan(spark, FOLDER))) == normalise(want)


def test_changes_turn_the_old_report_into_the_new_one(spark, scratch):
    site_pages = read_table(spark, FOLDER, "site_pages")
    before = site_pages.filter(site_pages.fetched_at < dt.datetime(2026, 3, 16))
    old, new = (reports._country_reports(df, f"{scratch}/{i}") for i, df in enumerate((before, site_pages)))

    def figures(rows) -> dict:
        return {tuple(r[k] for k in plan.FIGURE_KEY): (r["name"], r["value"]) for r in rows}

    state, target = figures(old.collect()), figures(new.collect())
    changes = reports.report_changes(spark, FOLDER).collect()
    assert {r.change for r in changes} >= {"added", "changed"} and len(changes) < len(state) + len(target)
    for r in changes:
        key = tuple(r[k] for k in plan.FIGURE_KEY)
        assert state.get(key, (None, None)) == (r.old_name, r.old_value) and (key in state) == (r.change != "added")
        state[key] = (r.new_name, r.new_value)
        if r.change == "removed":
            del state[key]
    assert state == target and plan.changed_figures(new, new).count() == 0


def _yearly(members: list, events: list) -> list[tuple]:
    """The yearly metrics as plain sums; members as signup years."""
    signups, sums = Counter(members), defaultdict(Counter)
    for e in events:
        sums[e.year].update({"points": e.points, e.event_type: 1})
    known = [y for y in members if y is not None]
    first, last = min([*sums, *(known or [AS_OF_YEAR])]), max([*sums, *known, AS_OF_YEAR])
    rows, totals = [], Counter()
    for year in range(first, last + 1):
        own = [signups[year], *(sums[year][k] for k in ("points", "exercise", "problem"))]
        totals.update(dict(enumerate(own)))
        rows.append((year, *(x for i, n in enumerate(own) for x in (n, totals[i]))))
    return rows


def test_yearly_metrics_of_pages_and_cells(spark):
    for job, members, events in ((pages.yearly_metrics_from_pages, pages.extract_members, pages.extract_activity),
                                 (cells.yearly_metrics_from_cells, cells.clean_members, cells.clean_activity)):
        dates = [m.signup_date and m.signup_date.year for m in members(spark, FOLDER).collect()]
        assert normalise(spark_rows(job(spark, FOLDER))) == normalise(_yearly(dates, events(spark, FOLDER).collect()))


def test_summary_of_each_country(spark):
    members = snapshot_members(read_table(spark, FOLDER, "profile_snapshot")).collect()
    events = read_table(spark, FOLDER, "event_snapshot").collect()
    names = {c.country_id: c.country_name for c in read_table(spark, FOLDER, "countries").collect()}
    want = []
    for country in {m.country_id for m in members}:
        own = {m.link: m.signup_year for m in members if m.country_id == country}
        solved = [e for e in events if e.link in own]
        want.append((country, names.get(country), len(own), sum(y is not None for y in own.values()), len(solved), _yearly(list(own.values()), solved)[0][0]))
    assert normalise(spark_rows(snapshot.report_summary_by_country(spark, FOLDER))) == normalise(want)


def test_csv_files_hold_the_report(spark):
    rows = {r.table: r for r in reports.export_report_csv(spark, FOLDER).collect()}
    report = reports._snapshot_report(spark, FOLDER)
    assert set(rows) == set(plan.CSV_TABLES.values())
    for name, file in plan.CSV_TABLES.items():
        found = []
        for part in glob.glob(rows[file].path.removeprefix("file:") + "/*.csv"):
            with open(part, newline="", encoding="utf-8") as f:
                header, *lines = csv.reader(f)
                assert header == report.get(name).columns
                found += [tuple(line) for line in lines]
        # Times are written in another form than text casts give.
        texts = [c for c, kind in report.get(name).dtypes if not kind.startswith("timestamp")]
        at = [report.get(name).columns.index(c) for c in texts]
        want = plan._csv_ready(report.get(name)).select(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in texts]).collect()
        assert len(found) == rows[file].rows
        assert Counter(tuple(line[i] for i in at) for line in found) == Counter(map(tuple, want))
