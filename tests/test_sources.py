"""Reading stored tables: declared schemas, and a missing table reads as empty."""

from __future__ import annotations

from solvestats import schemas
from solvestats.jobs import snapshot
from solvestats.sources.tables import read_table


def test_missing_table_reads_as_empty(spark, scratch):
    df = read_table(spark, scratch, "profile_snapshot")
    assert df.count() == 0
    assert df.schema == schemas.PROFILE_SNAPSHOT


def test_members_snapshot_from_missing_table(spark, scratch):
    df = snapshot.load_members_snapshot(spark, scratch)
    assert df.count() == 0
    assert df.columns == ["name", "link", "score", "exercises_completed", "problems_solved",
                          "signup_date", "signup_year", "gender", "country_id"]


def test_queries_on_empty_tables(spark, scratch):
    assert snapshot.yearly_metrics(spark, scratch).count() == 0
    assert snapshot.yearly_metrics_by_gender(spark, scratch).count() == 0
    assert snapshot.yearly_metrics_by_gender_with_unknown(spark, scratch).count() == 0
    assert snapshot.top_n_by_year_gender(spark, scratch).count() == 0
    assert snapshot.points_distribution(spark, scratch).count() == 0
    assert snapshot.podium_points(spark, scratch).count() == 0
    assert snapshot.metric_series_by_gender(spark, scratch).count() == 0
    row = snapshot.report_summary(spark, scratch).first()
    assert (row.first_year, row.members, row.dated_members, row.events) == (None, 0, 0, 0)
