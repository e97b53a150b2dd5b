"""Cleaning rules on hand-written cell texts (all values made up for the test)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from solvestats.config import SiteConfig
from solvestats.functions import french_date, mdy_date, signup_year_from_string
from solvestats.operators import clean

D = dt.date


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_counters(spark):
    rows = [("1 234",), ("1 234",), ("-5",), ("12/340",), ("812 pts",), ("n/a",), ("",), (None,),
            ("99999999999999999999",)]
    df = spark.createDataFrame([("l", r[0], r[0], r[0]) for r in rows],
                               "link string, score_raw string, exercises_raw string, problems_raw string")
    got = [r.score for r in clean.clean_counters(df).collect()]
    assert got == [1234, 1234, 5, 12340, 812, 0, 0, 0, None]


def test_french_dates(spark):
    df = one_col(spark, ["3 février 2021", "AOÛT 2022", "31 février 2021", "3 fevrier 2021",
                         "1er mai 2021", "2021", None])
    got = [r[0] for r in df.select(french_date(F.col("v"))).collect()]
    assert got == [D(2021, 2, 3), D(2022, 8, 1), None, None, None, None, None]


def test_signup_sentences(spark):
    site = SiteConfig(site_name="Example")
    texts = [
        "Ana s'est inscrite sur Example le 3 février 2021.",
        "Bo s'est inscrit sur Example le5 mai 2020.",
        "Cy s'est inscrite sur Example le 31 février 2021.",
        "Di s'est inscrit sur Example le 1er mai 2020.",
        "Ed s’est inscrit sur Example le 5 mai 2020.",
        "Fa s'est inscrit sur Autre le 5 mai 2020.",
        "Gi s'est inscrit sur Example le 5 MAI 2020 puis s'est inscrite sur Example le 6 juin 2021",
        "Ho s'est inscrit sur Example le mai 2020.",
        "Iv s'est inscrit sur Example le 3 fe\u0301vrier 2021.",
        None,
        "",
    ]
    df = spark.createDataFrame([(f"l{i}", t) for i, t in enumerate(texts)],
                               "link string, signup_text string")
    got = {r.link: (r.signup_date, r.gender) for r in clean.extract_signup(df, site).collect()}
    assert got["l0"] == (D(2021, 2, 3), "female")
    assert got["l1"] == (D(2020, 5, 5), "male")
    assert got["l2"] == (None, "female")
    assert got["l3"] == (None, "unknown")
    assert got["l4"] == (None, "unknown")
    assert got["l5"] == (None, "unknown")
    assert got["l6"] == (D(2021, 6, 6), "female")
    assert got["l7"] == (None, "unknown")
    # a decomposed accent is not a letter of the month word
    assert got["l8"] == (None, "unknown")
    assert got["l9"] == (None, "unknown")
    assert got["l10"] == (None, "unknown")


def test_signup_year_and_date(spark):
    df = one_col(spark, ["02/03/2021", "99/99/2021", "2021-02-03", "", None, "02/30/2021", "1/2/2021"])
    rows = df.select(signup_year_from_string(F.col("v")).alias("y"), mdy_date(F.col("v")).alias("d")).collect()
    assert [r.y for r in rows] == [2021, 2021, None, None, None, 2021, 2021]
    assert [r.d for r in rows] == [D(2021, 2, 3), None, None, None, None, None, None]


def _cells(spark, rows):
    return spark.createDataFrame(
        rows, "link string, name string, pos int, points_raw string, date_raw string, label string"
    )


def test_activity_dates(spark):
    raw = ["4/11/23 08h15", "4/11/23", "4/11/2023", " 4/11/23", "31/02/23", "hier", "", None, "29/02/24"]
    cells = _cells(spark, [("l", "n", i, "+ 1", d, "Exercice 1") for i, d in enumerate(raw)])
    got = {r.pos: r.event_date for r in clean.parse_activity_dates(cells).collect()}
    assert got == {0: D(2023, 11, 4), 1: D(2023, 11, 4), 2: D(2023, 11, 4), 3: D(2023, 11, 4),
                   8: D(2024, 2, 29)}


def test_points_and_types(spark):
    pts = ["+ 45", "45", "+", "+ 1 200", "+15", "", None]
    labels = ["Problème #12", "Problème#12", "Problème 12", "Concours 3", "Exercice 9", "x", "y"]
    cells = _cells(spark, [("l", "n", i, p, "1/1/20", lab) for i, (p, lab) in enumerate(zip(pts, labels))])
    got = sorted((r.pos, r.points, r.event_type) for r in clean.score_activity(cells).collect())
    assert got == [(0, 45, "problem"), (1, 0, "problem"), (2, 0, "exercise"), (3, 1, "exercise"),
                   (4, 15, "exercise"), (5, 0, "exercise"), (6, 0, "exercise")]


def test_dedup_keeps_smallest_pos(spark):
    long_a = "Exercice " + "x" * 80 + " A"
    long_b = "Exercice " + "x" * 80 + " B"
    rows = [
        ("l", "n", 3, "+ 5", "1/1/20 10h00", "Exercice 1"),
        ("l", "n", 1, "+ 5", "1/1/20 10h00", "Exercice 1"),
        ("l", "n", 2, "+ 5", "1/1/20 11h00", "Exercice 1"),
        ("l", "n", 4, "+ 5", "1/1/20 10h00", long_b),
        ("l", "n", 5, "+ 5", "1/1/20 10h00", long_a),
        ("l", "n", 6, None, None, "Exercice 2"),
        ("l", "n", 7, None, None, "Exercice 2"),
    ]
    kept = sorted(r.pos for r in clean.dedup_activity(_cells(spark, rows)).collect())
    assert kept == [1, 2, 4, 6]


def test_clean_activity_keeps_identical_solves(spark):
    rows = [
        ("l", "n", 0, "+ 5", "1/1/20 10h00", "Exercice 1"),
        ("l", "n", 1, "+ 5", "1/1/20 11h00", "Exercice 1"),
        ("l", "n", 2, "+ 5", "hier", "Exercice 3"),
    ]
    out = clean.clean_activity(_cells(spark, rows)).collect()
    assert len(out) == 2
    assert {tuple(r) for r in out} == {("n", "l", D(2020, 1, 1), 2020, 5, "exercise")}


def test_clean_members_picks_best_row(spark):
    rows = [
        ("l1", "Zed", "10", "1", "1", None),
        ("l1", "Abe", "10", "1", "1", "x s'est inscrit sur Example le 2 mai 2020"),
        ("l1", "Abe", "9", "9", "9", None),
        ("l2", "Cy", "n/a", "", None, None),
    ]
    df = spark.createDataFrame(rows, "link string, name string, score_raw string, exercises_raw string,"
                                     " problems_raw string, signup_text string")
    got = {r.link: tuple(r) for r in clean.clean_members(df, SiteConfig(site_name="Example")).collect()}
    assert got["l1"] == ("l1", "Abe", 10, 1, 1, D(2020, 5, 2), "male")
    assert got["l2"] == ("l2", "Cy", 0, 0, 0, None, "unknown")
