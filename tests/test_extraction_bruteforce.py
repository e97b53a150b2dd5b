"""Page extraction against a brute-force regular-expression reading of the
same stored pages (the generated markup is regular enough for that).  Members
are compared on every page; events on pages that are not cut off, since a
truncated last row is closed by the tree parser but has no closing tag for a
regular expression to find."""

from __future__ import annotations

import datetime as dt
import html as h
import re
from collections import Counter

import duckdb
import pytest

from solvestats.jobs import pages

from helpers import data_dir

MONTHS = ["janvier", "février", "mars", "avril", "mai", "juin", "juillet", "août", "septembre",
          "octobre", "novembre", "décembre"]
SIGNUP = (("female", r"s'est inscrite sur Exerciseur le\s*(\d{1,2} \w+ \d{4})"),
          ("male", r"s'est inscrit(?!e) sur Exerciseur le\s*(\d{1,2} \w+ \d{4})"))


def _text(s):
    return h.unescape(re.sub(r"<[^>]*>", "", s))


def _nodes(s, sep=""):
    parts = (t.strip() for t in h.unescape(re.sub(r"<[^>]*>", "\x00", s)).split("\x00"))
    return sep.join(t for t in parts if t)


def _digits(s):
    if s is None:
        return 0
    x = re.sub(r"[^0-9]", "", s)
    return int(x) if x else 0


def _member(page, roster_name, country):
    m = re.search(r'<span class="fw-bold">(.*?)</span>', page, re.S)
    name = _text(m.group(1)).strip() if m else roster_name
    sc = re.search(r'>Score</td>.*?<td class="myvalue">(.*?)</td>', page, re.S)
    ex = re.search(r'>Exercices<.*?<div class="progress_nb">(.*?)</div>', page, re.S)
    pr = re.search(r'>Problèmes<.*?<div class="progress_nb">(.*?)</div>', page, re.S)
    sg = re.search(r'<div class="g-col-12 basic_container p-1">(.*?)</div>', page, re.S)
    date, gender = None, "unknown"
    if sg:
        sentence = _nodes(sg.group(1))
        for g, pattern in SIGNUP:
            mm = re.search(pattern, sentence)
            if mm:
                gender = g
                day, month, year = mm.group(1).split()
                try:
                    date = dt.date(int(year), MONTHS.index(month.lower()) + 1, int(day))
                except ValueError:
                    date = None
                break
    return name, (name, _digits(_text(sc.group(1)).strip() if sc else None),
                  _digits(_text(ex.group(1)) if ex else None),
                  _digits(_text(pr.group(1)) if pr else None), date, gender, country)


def _events(page, name, link):
    table = re.search(r'<div class="resolution_container_table">'
                      r'<table class="table middle_aligned my-0">(.*)', page, re.S)
    seen, out = set(), []
    for row in re.findall(r"<tr>(.*?)</tr>", table.group(1), re.S) if table else []:
        cells = re.findall(r"<td[^>]*>(.*?)</td>", row, re.S)
        if len(cells) < 4:
            continue
        points_raw, date_raw, label = _nodes(cells[0]), _nodes(cells[1]), _nodes(cells[3], " ")
        run = re.search(r"[0-9]+", points_raw)
        points = int(run.group(0)) if "+" in points_raw and run else 0
        mm = re.match(r"\s*([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})", date_raw)
        if not mm:
            continue
        year = int(mm.group(3)) + (2000 if len(mm.group(3)) == 2 else 0)
        try:
            day = dt.date(year, int(mm.group(2)), int(mm.group(1)))
        except ValueError:
            continue
        key = (date_raw, label[:80], points)
        if key in seen:
            continue
        seen.add(key)
        kind = "problem" if ("Problème #" in label or "Problème#" in label) else "exercise"
        out.append((name, link, day, day.year, points, kind))
    return out


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_extraction_matches_brute_force(spark, dataset):
    folder = data_dir(dataset)
    current = dict(duckdb.sql(
        f"SELECT url, html FROM read_parquet('{folder}/site_pages.parquet') "
        "WHERE status = 200 AND html IS NOT NULL "
        "QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) = 1").fetchall())
    roster = {r.link: (r.name, r.country_id) for r in pages.extract_roster(spark, folder).collect()}
    want_members, want_events, whole = {}, [], set()
    for link, (roster_name, country) in roster.items():
        page = current.get(link)
        if page is None:
            continue
        name, want_members[link] = _member(page, roster_name, country)
        if page.rstrip().lower().endswith("</html>"):
            whole.add(link)
            want_events += _events(page, name, link)
    got_members = {r.link: (r.name, r.score, r.exercises_completed, r.problems_solved,
                            r.signup_date, r.gender, r.country_id)
                   for r in pages.extract_members(spark, folder).collect()}
    assert got_members == want_members
    got_events = [tuple(r) for r in pages.extract_activity(spark, folder).collect() if r.link in whole]
    assert Counter(got_events) == Counter(want_events)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_member_upserts_match_brute_force(spark, dataset):
    from solvestats.jobs import streams

    folder = data_dir(dataset)
    latest = duckdb.sql(
        f"SELECT url, html, fetched_at FROM read_parquet('{folder}/site_pages.parquet') "
        "WHERE status = 200 AND html IS NOT NULL "
        "AND regexp_full_match(url, 'https://www\\.exerciseur\\.example/users/[0-9]+') "
        "QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) = 1").fetchall()
    want = {}
    for url, page, fetched_at in latest:
        _, (name, score, ex, pr, date, gender, _) = _member(page, None, None)
        want[url] = (name, score, ex, pr, date, gender, fetched_at)
    got = {r.link: (r.name, r.score, r.exercises_completed, r.problems_solved, r.signup_date,
                    r.gender, r.fetched_at)
           for r in streams.upsert_members_from_pages(spark, folder).collect()}
    assert got == want
