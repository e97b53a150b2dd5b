"""Reports of all countries in one run, and reports that keep saved metrics."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import data_dir, normalise, spark_rows
from solvestats.jobs import pages, reports, snapshot
from solvestats.operators import leaderboards, metrics
from solvestats.operators.members import with_signup_year_from_date
from solvestats.plans.report import report_figures


def test_each_country_equals_a_run_on_that_country_alone(spark):
    folder = data_dir("sf0.001")
    got = reports.country_reports(spark, folder).cache()
    assert got.count() == got.select("country_id", "report_table", "year", "gender", "item").distinct().count()
    members = with_signup_year_from_date(pages.extract_members(spark, folder)).cache()
    activity = pages.extract_activity(spark, folder).cache()
    largest = [r[0] for r in members.groupBy("country_id").count().orderBy(F.desc("count")).take(2)]
    for country in largest:
        own = members.filter(F.col("country_id") == country)
        events = activity.join(own.select("link"), "link", "left_semi")
        want = report_figures({
            "yearly_metrics": metrics.yearly_metric_series(metrics.yearly_metrics(own, events), None, None),
            "yearly_metrics_by_gender": metrics.yearly_metrics_by_gender(own, events),
            "top_n_by_year": leaderboards.top_n(leaderboards.points_by(events, []), 3),
            "top_n_by_year_gender": leaderboards.top_n(leaderboards.gendered_points(events, own), 2, ["gender"]),
        })
        mine = got.filter(F.col("country_id") == country).drop("country_id")
        assert normalise(spark_rows(mine)) == normalise(spark_rows(want))


def test_written_reports_hold_members_activity_and_summaries(spark, tmp_path):
    folder = data_dir("sf0.001")
    reports.country_reports(spark, folder, str(tmp_path / "reports"))
    members, activity, summary = (
        spark.read.parquet(str(tmp_path / "reports" / name)) for name in ("members", "activity", "summary"))
    rows = summary.collect()
    assert {r.country_id for r in rows} == {r.country_id for r in pages.listing_sizes(spark, folder).collect()}
    for table, figure in ((members, "members"), (activity, "events")):
        counts = {r.country_id: r["count"] for r in table.groupBy("country_id").count().collect()}
        assert counts == {r.country_id: r[figure] for r in rows if r[figure]}


def test_report_of_one_country(spark, tmp_path):
    folder = data_dir("sf0.001")
    sizes = pages.listing_sizes(spark, folder).collect()
    largest = min(sizes, key=lambda r: (-(r.country_count or 0), r.country_id)).country_id
    every = reports.country_reports(spark, folder).cache()
    other = every.filter(F.col("country_id") != largest).select(F.min("country_id")).first()[0]
    for country, got in [(largest, reports.build_country_report(spark, folder, target=str(tmp_path / "report"))),
                         (other, reports.build_country_report(spark, folder, other))]:
        want = every.filter(F.col("country_id") == country)
        assert got.columns == want.columns and normalise(spark_rows(got)) == normalise(spark_rows(want))
    members = spark.read.parquet(str(tmp_path / "report" / "members"))
    assert {r.country_id for r in members.select("country_id").distinct().collect()} == {largest}
    assert reports.build_country_report(spark, folder, -5).count() == 0


def test_summaries_add_up_to_all_members_and_events(spark):
    folder = data_dir("sf0.001")
    rows = reports.report_summary_from_pages(spark, folder).collect()
    sizes = {r.country_id: (r.country_count, r.num_pages) for r in pages.listing_sizes(spark, folder).collect()}
    assert {r.country_id: (r.country_count, r.num_pages) for r in rows} == sizes
    assert sum(r.members for r in rows) == pages.extract_members(spark, folder).count()
    assert sum(r.events for r in rows) == pages.extract_activity(spark, folder).count()
    metric_rows = reports.country_reports(spark, folder).filter("report_table = 'yearly_metrics'")
    firsts = {r[0]: r[1] for r in metric_rows.groupBy("country_id").agg(F.min("year")).collect()}
    assert {r.country_id: r.first_year for r in rows if r.members} == firsts
    assert all(r.first_year is None for r in rows if not r.members)


def test_saved_metrics_stay_while_leaders_follow_new_events(spark):
    folder = data_dir("sf0.001")
    got = reports.report_from_saved_metrics(spark, folder).cache()

    def figures(table):
        return got.filter(F.col("report_table") == table)

    late = figures("yearly_metrics").filter("item = 'points_gained_per_year' AND year > 2024").collect()
    assert late and all(r.value == 0 for r in late)
    for query in ("top_n_by_year", "top_n_by_year_gender", "podium_points", "points_distribution"):
        want = report_figures({query: getattr(snapshot, query)(spark, folder)})
        assert normalise(spark_rows(figures(query))) == normalise(spark_rows(want)), query
