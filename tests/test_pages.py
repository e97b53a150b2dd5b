"""Page extraction on hand-written pages (all pages, names and links are made
up for the test), and an exact round trip: pages rendered from member and
event rows are extracted back into the same rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from solvestats.config import SiteConfig
from solvestats.operators import extract, listings
from solvestats.sources.pages import current_pages, damaged_pages, failed_fetches

SITE = SiteConfig(base_url="https://example.test", site_name="Example")
T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def listing_url(country, page):
    return f"https://example.test/users?country={country}&page={page}&title=0"


def listing_page(country, rows, options=None, pagination=()):
    opts = "".join(f'<option value="{v}">{t}</option>' for v, t in (options or []))
    select = f'<select id="country">{opts}</select>' if options is not None else ""
    body = "".join(
        f'<tr><td>{i}</td><td><a href="{href}">{name}</a></td></tr>' if href
        else f"<tr><td>{i}</td><td>{name}</td></tr>"
        for i, (name, href) in enumerate(rows, 1)
    )
    pag = "".join(f'<li><a href="{h}">p</a></li>' for h in pagination)
    return (f"<html><body>{select}<table id=\"users_table\"><tr><th>#</th><th>Nom</th></tr>{body}"
            f"</table><ul class=\"pagination\">{pag}</ul></body></html>")


def pages_df(spark, rows):
    return spark.createDataFrame(rows, "url string, html string, status int, fetched_at timestamp")


def sizes_of(spark, html, country=7):
    cur = current_pages(pages_df(spark, [(listing_url(country, 1), html, 200, T0)]))
    return [tuple(r)[:3] for r in extract.listing_sizes(cur, SITE).collect()]


def test_listing_size_from_option(spark):
    html = listing_page(7, [("Ana", "/users/1"), ("No link", None)],
                        options=[("0", "Tous (900)"), ("7", "Utopia (51)")],
                        pagination=["/users?country=7&amp;page=2&amp;title=0"])
    assert sizes_of(spark, html) == [(7, 51, 2)]


def test_listing_size_from_pagination(spark):
    html = listing_page(7, [("Ana", "/users/1")],
                        pagination=["/users?country=7&amp;page=2&amp;title=0",
                                    "/users?country=17&amp;page=9&amp;title=0",
                                    "/users?country=7&amp;page=x"])
    assert sizes_of(spark, html) == [(7, 100, 2)]


def test_listing_without_links_has_one_page(spark):
    assert sizes_of(spark, listing_page(7, [])) == [(7, 50, 1)]


def test_roster_keeps_first_occurrence(spark):
    html = listing_page(7, [("Ana", "/users/1"), ("No link", None), ("Ana again", "/users/1"),
                            ("Abs", "https://other.test/users/2")],
                        options=[("7", "Utopia (3)")])
    cur = current_pages(pages_df(spark, [(listing_url(7, 1), html, 200, T0)]))
    urls = extract.listing_urls(extract.listing_sizes(cur, SITE), SITE)
    roster = sorted(tuple(r) for r in extract.extract_roster(cur, urls, SITE).collect())
    assert roster == [(7, "Abs", "https://other.test/users/2"), (7, "Ana", "https://example.test/users/1")]


PROFILE = """<html><body>
<span class="fw-bold">  Ana  Bel </span>
<table><tr><td>Score</td><td class="myvalue">1 046</td></tr></table>
<b>Exercices</b><div class="progress_nb">2</div>
<b>Problèmes</b><div class="progress_nb">1</div>
<div class="g-col-12 basic_container p-1">Ana s'est inscrite sur Example le <b>1 mars 2020</b>.</div>
<div class="resolution_container_table"><table class="table middle_aligned my-0">
  <tr><td>+ 40</td><td>2/06/22 10h30</td><td></td><td>Problème #7</td></tr>
  <tr><td>+ 40</td><td>2/06/22 10h30</td><td></td><td>Problème #7</td></tr>
  <tr><td></td><td>5/03/20 09h00</td><td></td><td>Exercice 1</td></tr>
  <tr><td colspan="4">Voir plus</td></tr>
</table></div></body></html>"""


def _roster(spark, link="https://example.test/users/1", name="Ana listed"):
    return spark.createDataFrame([(7, name, link)], "country_id bigint, name string, link string")


def test_profile_page(spark):
    cur = current_pages(pages_df(spark, [("https://example.test/users/1", PROFILE, 200, T0)]))
    members = [tuple(r) for r in extract.extract_members(_roster(spark), cur, SITE).collect()]
    assert members == [("Ana  Bel", "https://example.test/users/1", 1046, 2, 1,
                        dt.date(2020, 3, 1), "female", 7)]
    events = sorted(tuple(r) for r in extract.extract_activity(_roster(spark), cur, SITE).collect())
    assert events == [
        ("Ana  Bel", "https://example.test/users/1", dt.date(2020, 3, 5), 2020, 0, "exercise"),
        ("Ana  Bel", "https://example.test/users/1", dt.date(2022, 6, 2), 2022, 40, "problem"),
    ]


def test_damaged_profile_gives_defaults(spark):
    cut = PROFILE[: PROFILE.index("Score")]
    stored = pages_df(spark, [("https://example.test/users/1", cut, 200, T0)])
    cur = current_pages(stored)
    row = extract.extract_members(_roster(spark), cur, SITE).first()
    assert (row.name, row.score, row.exercises_completed, row.problems_solved, row.gender) == (
        "Ana  Bel", 0, 0, 0, "unknown")
    assert damaged_pages(stored).count() == 1


def test_non_html_pages_extract_nothing(spark):
    junk = [("https://example.test/users/1", "not <html at all", 200, T0)]
    cur = current_pages(pages_df(spark, junk))
    assert extract.extract_activity(_roster(spark), cur, SITE).count() == 0
    row = extract.extract_members(_roster(spark), cur, SITE).first()
    assert row.name == "Ana listed"


def test_current_page_is_latest_success(spark):
    u = "https://example.test/users/1"
    rows = [
        (u, "<html>old</html>", 200, T0),
        (u, "<html>new</html>", 200, T0 + dt.timedelta(days=1)),
        (u, None, 500, T0 + dt.timedelta(days=2)),
        (u, "<html>new</html>", 200, T0 + dt.timedelta(days=1)),
        ("https://example.test/users/2", "", 503, T0),
        ("https://example.test/users/2", None, 404, T0 + dt.timedelta(hours=1)),
        ("https://example.test/users/3", "", 200, T0),
    ]
    df = pages_df(spark, rows)
    cur = {r.url: r.html for r in current_pages(df).collect()}
    assert cur == {u: "<html>new</html>", "https://example.test/users/3": ""}
    failed = [tuple(r) for r in failed_fetches(df).collect()]
    assert failed == [("https://example.test/users/2", 2, T0, T0 + dt.timedelta(hours=1), 404)]


def test_follow_pagination(spark):
    def page(n, links):
        return listing_page(7, [], pagination=[f"/users?country=7&amp;page={p}&amp;title=0" for p in links]
                            + ["/users?country=8&amp;page=9&amp;title=0"])

    rows = [
        (listing_url(7, 1), page(1, [2]), 200, T0),
        (listing_url(7, 2), page(2, [1, 3]), 200, T0),
        (listing_url(7, 3), page(3, [4, 5]), 200, T0),
        (listing_url(7, 5), page(5, []), 200, T0),
        (listing_url(7, 6), page(6, [1]), 200, T0),
        (listing_url(8, 9), page(9, []), 200, T0),
    ]
    got = sorted(tuple(r) for r in listings.follow_pagination(current_pages(pages_df(spark, rows)), SITE)
                 .collect())
    assert got == [(7, 1, 0), (7, 2, 1), (7, 3, 2), (7, 5, 3)]


def _render_profile(name, signup, gender, events):
    months = ["janvier", "février", "mars", "avril", "mai", "juin", "juillet", "août",
              "septembre", "octobre", "novembre", "décembre"]
    verb = "inscrite" if gender == "female" else "inscrit"
    sentence = (f'<div class="g-col-12 basic_container p-1">{name} s\'est {verb} sur Example le '
                f"<b>{signup.day} {months[signup.month - 1]} {signup.year}</b>.</div>")
    rows = "".join(
        f"<tr><td>{'+ ' + str(p) if p else ''}</td><td>{d.day}/{d.month:02d}/{d.year % 100:02d} 10h00"
        f"</td><td><i></i></td><td><a href=\"/c/1\">{'Problème #' if t == 'problem' else 'Exercice '}"
        f"{k} &mdash; Sujet</a></td></tr>"
        for k, (d, p, t) in enumerate(events)
    )
    return (f'<html><body><h1><span class="fw-bold"> {name} </span></h1>'
            f'<table><tr><td>Score</td><td class="myvalue">{sum(p for _, p, _ in events)}</td></tr></table>'
            f'<div><b>Exercices</b></div><div class="progress_nb">{len(events)}</div>'
            f'<div><b>Problèmes</b></div><div class="progress_nb">0</div>{sentence}'
            f'<div class="resolution_container_table"><table class="table middle_aligned my-0">{rows}'
            f'<tr><td colspan="4">Voir plus</td></tr></table></div></body></html>')


@pytest.mark.parametrize("seed", [1, 2])
def test_round_trip(spark, seed):
    rng = random.Random(seed)
    first_names = ["Ana", "Bo", "Élise", "Zoé", "Noa", "Ilan"]
    members, events, pages = [], [], []
    for i in range(30):
        link = f"https://example.test/users/{100 + i}"
        name = f"{rng.choice(first_names)} {rng.choice(['Bel', 'Durand', 'Ngo'])}"
        signup = dt.date(rng.randint(2015, 2024), rng.randint(1, 12), rng.randint(1, 28))
        gender = rng.choice(["male", "female"])
        evs = [(dt.date(rng.randint(2015, 2026), rng.randint(1, 12), rng.randint(1, 28)),
                rng.choice([0, 3, 5, 40]), rng.choice(["exercise", "problem"]))
               for _ in range(rng.randint(0, 12))]
        members.append((name, link, signup, gender))
        events += [(name, link, d, d.year, p, t) for d, p, t in evs]
        pages.append((link, _render_profile(name, signup, gender, evs), 200, T0))
    listing = listing_page(3, [(m[0], m[1].replace("https://example.test", "")) for m in members],
                           options=[("3", f"Pays ({len(members)})")])
    pages.append((listing_url(3, 1), listing, 200, T0))
    cur = current_pages(pages_df(spark, pages))
    urls = extract.listing_urls(extract.listing_sizes(cur, SITE), SITE)
    roster = extract.extract_roster(cur, urls, SITE)
    got_members = sorted((r.name, r.link, r.signup_date, r.gender)
                         for r in extract.extract_members(roster, cur, SITE).collect())
    assert got_members == sorted(members)
    got_events = sorted(tuple(r) for r in extract.extract_activity(roster, cur, SITE).collect())
    assert got_events == sorted(events)
    assert extract.extract_activity(roster, cur, SITE).agg(F.count("*")).first()[0] == len(events)


def test_report_snapshot_round_trip(spark, scratch):
    from solvestats.plans import report as plan

    rng = random.Random(7)
    pages, members = [], []
    for i in range(12):
        link = f"https://example.test/users/{200 + i}"
        name = f"Nom {i % 5}"
        signup = dt.date(2018 + i % 5, 1 + i % 12, 1 + i)
        evs = [(dt.date(2018 + rng.randint(0, 7), rng.randint(1, 12), rng.randint(1, 28)),
                rng.choice([0, 5, 30]), rng.choice(["exercise", "problem"])) for _ in range(rng.randint(0, 9))]
        members.append((name, link))
        pages.append((link, _render_profile(name, signup, rng.choice(["male", "female"]), evs), 200, T0))
    pages.append((listing_url(3, 1), listing_page(3, [(n, lk.replace("https://example.test", ""))
                                                      for n, lk in members],
                                                  options=[("3", "Pays (12)")]), 200, T0))
    built = plan.build_report_from_pages(pages_df(spark, pages), site=SITE)
    paths = plan.write_report_snapshot(built, scratch)
    assert set(paths) == set(plan.SNAPSHOT_TABLES)
    loaded = plan.load_report_snapshot(spark, scratch)
    for name in plan.SNAPSHOT_TABLES:
        assert sorted(loaded[name].collect()) == sorted(built.get(name).collect()), name
    derived = plan.report_from_saved(loaded)
    assert sorted(derived.get("top3").collect()) == sorted(built.get("top3").collect())
    assert sorted(derived.get("podium").collect()) == sorted(built.get("podium").collect())
    assert sorted(derived.get("yearly_metrics").collect()) == sorted(built.get("yearly_metrics").collect())


def test_missing_snapshot_tables_read_empty(spark, scratch):
    from solvestats.plans import report as plan

    loaded = plan.load_report_snapshot(spark, scratch)
    assert all(df.count() == 0 for df in loaded.values())
    assert loaded["activity"].columns == ["name", "link", "event_date", "year", "points", "event_type"]
