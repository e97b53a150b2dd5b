"""How jobs read and move rows where tables are large; all rows are made up for the test."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from solvestats import schemas
from solvestats.jobs import reports
from solvestats.operators import accounts, extract, html, leaderboards
from solvestats.plans import refresh, report

from helpers import data_dir


def plan_lines(df, part):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if part in line]


def stored_events(spark, folder):
    day = dt.datetime(2024, 5, 1)
    rows = [("Ana", "l1", day, 2024, 5, "exercise"), ("Abe", "l1", day, 2024, None, "problem"), (None, "l2", day, 2024, None, "problem")]
    spark.createDataFrame(rows, schemas.EVENT_SNAPSHOT).write.parquet(f"{folder}/events")
    return spark.read.parquet(f"{folder}/events")


def test_activity_summary_does_not_sort_all_events(spark, scratch):
    got = accounts.member_activity_summary(stored_events(spark, scratch))
    assert "HashAggregate" in plan_lines(got, "Aggregate")[-1]
    assert {(r.link, r.name, r.events, r.points) for r in got.collect()} == {("l1", "Abe", 2, 5), ("l2", None, 1, 0)}


def test_yearly_points_do_not_sort_all_events(spark, scratch):
    got = accounts.member_yearly_points(stored_events(spark, scratch))
    assert "HashAggregate" in plan_lines(got, "Aggregate")[-1]
    assert {tuple(r) for r in got.collect()} == {("l1", 2024, "Abe", 5, 1, 1, 2), ("l2", 2024, None, 0, 0, 1, 1)}


def test_top_accounts_do_not_sort_all_events(spark, scratch):
    got = leaderboards.top_n_by_link(stored_events(spark, scratch))
    assert "HashAggregate" in plan_lines(got, "Aggregate")[-1]
    assert [tuple(r) for r in got.orderBy("rank").collect()] == [(2024, "l1", "Abe", 5, 1), (2024, "l2", None, 0, 2)]


def test_country_reports_clean_events_once(spark, scratch, monkeypatch):
    read, tables = [], report.country_tables
    monkeypatch.setattr(report, "country_tables", lambda members, activity: read.extend(activity.inputFiles()) or tables(members, activity))
    reports.country_reports(spark, data_dir("sf0.001"), scratch)
    assert read and all("/activity/" in file for file in read)


def test_plain_pages_need_no_general_parser(monkeypatch):
    page = '<!DOCTYPE html><p class="a">x &amp; y<br>z</b>!</p><td>1</td>'
    slow = html._TreeBuilder()
    slow.feed(page)
    slow.close()

    def shape(node):
        return node if isinstance(node, str) else (node.tag, node.attrs, [shape(c) for c in node.children])

    monkeypatch.setattr(html, "_TreeBuilder", None)
    assert shape(html.parse(page)) == shape(slow.root)


def test_usual_resolution_rows_need_no_tree(monkeypatch):
    row = '<tr><td>+ 5</td><td>1/1/20 10h00</td><td><i class="icon"></i></td><td><a href="/c"> {} &amp; </a></td></tr>'
    page = ('<div><span class="fw-bold">Ana</span><div class="resolution_container_table"><table class="table middle_aligned my-0">'
            + row.format("A") + row.format("B") + '<tr><td>1</td><td>2</td><td>x</td><td><b>C</b> c</td></tr></table></div>'
            '<table><tr><td>Score</td><td class="myvalue">7</td></tr></table></div>')
    # "Score" in a row counts as the text before a counter, so such a page is read as a whole.
    pages = [page, page.replace("<b>C</b> c", "Score"), page.replace(" A &amp; ", "Score"), page.replace("<td>Score", "<td>Rang"),
             page.replace("<td>Score", "<td>Rang").replace(" A &amp; ", "Score"), f"<script>{page}</script>", page + page]
    got = [html.read_profile(p) for p in pages]
    rest, rows = html._split_resolutions(page)
    assert [r["label"] for r in rows] == ["A &", "B &"] and "1/1/20" not in rest
    monkeypatch.setattr(html, "_split_resolutions", lambda page: None)
    assert got == [html.read_profile(p) for p in pages]


def test_events_of_pages_are_not_shuffled(spark):
    shown = [(3, "+ 5", "1/1/20 10h00", "Exercice 1"), (1, "+ 5", "1/1/20 10h00", "Exercice 1"), (2, "+ 5", "1/1/20 11h00", "Exercice 1"),
             (4, None, "2/1/20", "x" * 80 + " Problème #1"), (5, "0", "2/1/20", "x" * 80), (6, "+ 5", "31/2/20", "Exercice 2"), (7, None, None, None)]
    parsed = spark.createDataFrame([("l1", "Ana", shown), ("l2", None, shown[:1]), ("l3", "Abe", [])], (
        "link string, name string, resolutions array<struct<pos int, points_raw string, date_raw string, label string>>"))
    events = extract.activity_from_parsed(parsed)
    assert not plan_lines(events, "Exchange ")
    first, second = dt.date(2020, 1, 1), dt.date(2020, 1, 2)
    assert sorted(map(tuple, events.collect()), key=str) == sorted([
        ("Ana", "l1", first, 2020, 5, "exercise"), ("Ana", "l1", first, 2020, 5, "exercise"),
        ("Ana", "l1", second, 2020, 0, "problem"), (None, "l2", first, 2020, 5, "exercise")], key=str)


def test_html_of_changed_pages_is_moved_once(spark):
    known = spark.createDataFrame([], "link string, digest string")
    changed = refresh.changed_pages(spark.createDataFrame([], schemas.SITE_PAGES), known)
    parsed = refresh.parse_profile_pages(changed, ["link", "digest"])
    assert len(plan_lines(parsed, "REPARTITION_BY_NUM")) == 1
    assert not plan_lines(changed.repartition(refresh.parse_parallelism(spark), "link"), "Exchange SinglePartition")


def test_csv_files_are_bounded(spark, scratch):
    events = spark.range(25).selectExpr("id", "'a\nb' AS name").coalesce(1)
    path = report.export_csv(report.Report({"events": events}), scratch, rows_per_file=10)["events_df"]
    assert len([*Path(path).glob("*.csv")]) == 3
    assert report.read_csv(spark, path).count() == 25
