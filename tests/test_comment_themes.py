"""Themes of comments that are made up for the tests."""

from __future__ import annotations

import datetime as dt

from ridepulse import jobs
from ridepulse.plans import comments

NOW = dt.datetime(2018, 3, 5, 12)
SCHEMA = "id long, market string, feedback_time timestamp_ntz, grade int, comment string"


def themes(spark, texts):
    rows = spark.createDataFrame([(i, "m", NOW, 1, t) for i, t in enumerate(texts)], SCHEMA)
    found: dict[int, set] = {}
    for r in comments.themes_of_comments(rows).collect():
        found.setdefault(r.id, set()).add(r.theme)
    return found


def test_themes_in_several_languages(spark):
    found = themes(spark, ["Die BREMSE war kaputt", "los frenos, y el candado", "车锁打不开", None, " \n", "???", "Hello", "lock " * 5000])
    assert found == {0: {"brakes"}, 1: {"brakes", "lock"}, 2: {"lock"}, 5: {"other"}, 6: {"other"}, 7: {"lock"}}


def test_words_join_the_theme_they_stand_with(spark):
    texts = ["brakes squeal"] * 8 + ["it was squeal"] + ["the brakes", "the seat"] * 3 + ["squeal", "the"]
    found = themes(spark, texts)
    assert found[15] == {"brakes"} and found[16] == {"other"}


def test_counts_per_market_and_month(spark):
    rows = [(1, "a", NOW, 1, "lock and brakes"), (1, "b", NOW, 1, "lock and brakes"), (1, "a", NOW, 1, "lock and brakes"), (2, "a", NOW, 4, "lock"), (3, None, None, None, "hm"), (4, "a", NOW, 5, "")]
    found = {(r.market, r.theme): (r.month, r.comments, r.written, r.share, r.avg_grade) for r in comments.comment_themes(spark.createDataFrame(rows, SCHEMA)).collect()}
    march = dt.date(2018, 3, 1)
    assert found == {
        ("a", "lock"): (march, 2, 2, 1.0, 2.5), ("a", "brakes"): (march, 1, 2, 0.5, 1.0),
        ("b", "lock"): (march, 1, 1, 1.0, 1.0), ("b", "brakes"): (march, 1, 1, 1.0, 1.0),
        (None, "other"): (None, 1, 1, 1.0, None),
    }


def test_most_comments_of_the_sample_have_a_theme(spark, sf001):
    first, second = (jobs.comment_themes(spark, sf001).toPandas().sort_values(["market", "month", "theme"]) for _ in range(2))
    assert first.reset_index(drop=True).equals(second.reset_index(drop=True))
    written = first.drop_duplicates(["market", "month"]).written.sum()
    assert first[first.theme == "other"].comments.sum() < 0.2 * written
