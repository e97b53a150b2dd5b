"""Profiles and events across repeated fetches, against plain loops.

Pages, members and events in the first tests are made up.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

from solvestats import schemas
from solvestats.config import DEFAULT_SITE, SiteConfig
from solvestats.jobs import pages, streams
from solvestats.operators import extract, history
from solvestats.plans import refresh

from helpers import data_dir, normalise, spark_rows

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)
SITE = SiteConfig(base_url="https://example.test", site_name="Example")
ANA, BO, CY = (f"https://example.test/users/{i}" for i in (1, 2, 3))


def page(score: int, *solves: tuple[str, str, str]) -> str:
    rows = "".join(f"<tr><td>{points}</td><td>{day}</td><td></td><td>{label}</td></tr>" for points, day, label in solves)
    return (f'<html><body><span class="fw-bold">Member</span><table><tr><td>Score</td><td class="myvalue">{score}</td></tr></table>'
            f'<div class="resolution_container_table"><table class="table middle_aligned my-0">{rows}'
            '<tr><td colspan="4">Voir plus</td></tr></table></div></body></html>')


ONE, TWO, THREE = ("+ 5", "1/02/24 10h00", "Exercice 1"), ("+ 7", "2/02/24", "Problème #2"), ("", "3/02/24", "Exercice 3")


def after(days: int) -> dt.datetime:
    return T0 + dt.timedelta(days=days)


def test_events_take_the_profile_of_their_day(spark):
    versions = [(ANA, 1, "A", after(0)), (ANA, 2, "B", dt.datetime(2026, 3, 5)), (ANA, 3, None, dt.datetime(2026, 3, 7, 23, 59)), (BO, 1, "C", after(0))]
    days = [dt.date(2026, 3, d) for d in (4, 5, 7, 9)] + [dt.date(2020, 1, 1)] * 2
    events = spark.createDataFrame([(link, d) for link in (ANA, BO) for d in days], "link string, event_date date")
    table = spark.createDataFrame(versions, "link string, version int, name string, valid_from timestamp_ntz")
    got = normalise(spark_rows(history.with_profile_then(events, table, ["name"])))
    want = []
    for link in (ANA, BO):
        own = [v for v in versions if v[0] == link]
        for day in days:
            held = [v for v in own if v[3] < dt.datetime.combine(day + dt.timedelta(days=1), dt.time())]
            want.append((link, day, (held or own[:1])[-1][1], (held or own[:1])[-1][2], bool(held)))
    assert got == normalise(want)


def test_second_run_parses_changed_pages_only(spark, scratch):
    store = refresh.parsed_profiles(os.path.join(scratch, "parsed"))
    first = [(ANA, page(1, ONE), 200, after(0)), (BO, page(1, ONE, TWO), 200, after(0))]
    # Ana's page is fetched again without a change; Cy's is new.
    later = first + [(ANA, page(1, ONE), 200, after(4)), (BO, page(2), 200, after(4)), (CY, page(3), 200, after(4)), (CY, page(3), 200, after(4))]
    known, every = (spark.createDataFrame(rows, schemas.SITE_PAGES) for rows in (first, later))
    refresh.refresh_profiles(known, store, 1, SITE)

    def state(run: int) -> dict:
        return {r.link: (r.score, r.events, r.parsed_in_run) for r in refresh.refresh_profiles(every, store, run, SITE).collect()}

    want = {ANA: (1, 1, 1), BO: (2, 0, 2), CY: (3, 0, 2)}
    assert state(2) == want and state(2) == want and state(3) == want
    digests = store.read(spark).select("link", "digest")
    assert refresh.changed_pages(every, digests, SITE).count() == 0


def test_stored_pages_agree_between_jobs(spark):
    folder = data_dir("odd")
    members = normalise(tuple(r) for r in streams.upsert_members_from_pages(spark, folder).select("link", *history.PROFILE_VALUES).collect())
    versions = pages.member_history_from_pages(spark, folder).collect()
    assert normalise((r.link, *(r[c] for c in history.PROFILE_VALUES)) for r in versions if r.valid_to is None) == members
    fetches = extract.profile_fetches(pages._site_pages(spark, folder), DEFAULT_SITE).select("url", "fetched_at").distinct()
    assert sum(r.fetches for r in versions) == fetches.count()

    event = ["link", "event_date", "year", "points", "event_type"]
    events = Counter(tuple(r) for r in streams.upsert_activity_from_pages(spark, folder).select(*event).collect())
    then = pages.activity_with_profile_then(spark, folder).collect()
    assert Counter(tuple(r[c] for c in event) for r in then) == events
    order = defaultdict(list)
    for r in then:
        order[r.link].append((r.event_date, r.version))
    assert all(v == sorted(v, key=lambda x: x[1]) for v in map(sorted, order.values()))

    refreshed = pages.refresh_changed_pages(spark, folder).collect()
    assert normalise((r.link, *(r[c] for c in history.PROFILE_VALUES)) for r in refreshed) == members
    per_link = Counter(r[0] for r in events.elements())
    assert all(r.events == per_link[r.link] for r in refreshed) and {r.parsed_in_run for r in refreshed} == {1, 2}
