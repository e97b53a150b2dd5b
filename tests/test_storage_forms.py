"""Tables stored as one file or as part files, and sessions in other time
zones, give the same results."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from solvestats.jobs import cells, pages, reports, snapshot, streams
from solvestats.session import path_join

from helpers import data_dir, normalise, spark_rows


@pytest.mark.parametrize("name", ["stream_site_pages", "stream_clean_activity", "stream_activity_per_year"])
def test_streams_read_part_files(spark, scratch, name):
    single = data_dir("sf0.001")
    for table in ("site_pages", "resolution_cells", "event_snapshot"):
        spark.read.parquet(f"{single}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    query = getattr(streams, name)
    want = normalise(spark_rows(query(spark, single)))
    assert want and normalise(spark_rows(query(spark, scratch))) == want


def test_times_do_not_depend_on_the_session_zone(spark):
    folder, zone = data_dir("sf0.001"), spark.conf.get("spark.sql.session.timeZone")
    queries = [snapshot.validate_event_snapshot, snapshot.member_activity_summary, pages.failed_fetches]
    found = []
    try:
        for own in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", own)
            found.append([normalise(spark_rows(q(spark, folder))) for q in queries])
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found[0] == found[1]


def test_report_keeps_saved_metrics(spark, scratch):
    folder = data_dir("sf0.001")
    reports.save_metrics(spark, folder, path_join(scratch, "saved"))
    saved = spark.read.parquet(path_join(scratch, "saved", "yearly_metrics"))
    changed = saved.selectExpr(*[f"{c} + 1 AS {c}" if c == "points_gained_per_year" else c for c in saved.columns])
    os.makedirs(path_join(scratch, "other"))
    changed.write.parquet(path_join(scratch, "other", "yearly_metrics"))
    report = reports.rebuild_report(spark, folder, path_join(scratch, "other"))
    assert normalise(spark_rows(report.get("yearly_metrics").select(changed.columns))) == normalise(spark_rows(changed))


def test_french_date_texts(spark, scratch):
    texts = {
        "s'est inscrit sur Exerciseur le 3 février 2021.": dt.date(2021, 2, 3),
        "sur Exerciseur en AOÛT 2022": dt.date(2022, 8, 1),
        "sur Exerciseur le 1er mai 2020": None,
        "sur Exerciseur le 31 février 2021": None,
        "ailleurs le 3 mai 2021": None,
    }
    rows = [(str(i), None, None, None, None, t) for i, t in enumerate(texts)]
    columns = "link string, name string, score_raw string, exercises_raw string, problems_raw string, signup_text string"
    spark.createDataFrame(rows, columns).write.parquet(f"{scratch}/profile_fields.parquet")
    got = {r.link: r.parsed_date for r in cells.parse_french_dates(spark, scratch).collect()}
    assert got == {str(i): want for i, want in enumerate(texts.values())}


def test_task_popularity_counts_cleaned_rows(spark):
    folder = data_dir("sf0.001")
    tasks = cells.task_popularity(spark, folder)
    assert tasks.agg({"solves": "sum"}).first()[0] == cells.clean_activity(spark, folder).count()
    assert tasks.filter("solvers > solves").isEmpty()
