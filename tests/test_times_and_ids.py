"""Ids of new areas, depths of long chains, and times in any session time zone."""

import datetime

import pytest
from pyspark.sql import functions as F

from exposcore.functions.times import hour_of, microseconds_between
from exposcore.operators import hierarchy
from exposcore.plans import scoring


def test_every_new_row_gets_its_own_id(spark):
    rows = spark.range(0, 50_000, 1, 16).select((F.col("id") * 7 % 50_000).alias("osm_id"), F.repeat(F.lit("x"), 60).alias("name"))
    got = hierarchy.consecutive_ids(rows, "osm_id", 100).agg(F.count_distinct("id"), F.min("id"), F.max("id")).first()
    assert tuple(got) == (50_000, 101, 50_100)


def test_circle_of_areas_is_an_error(spark):
    edges = spark.createDataFrame([(1, 2), (2, 1)], "parent_osm_id long, child_osm_id long")
    found = hierarchy.discover(spark.createDataFrame([(1,)], "osm_id long"), edges)
    with pytest.raises(ValueError):
        hierarchy.depths(found, edges, edges)


def test_times_do_not_depend_on_the_session_time_zone(spark):
    # Clocks in New York skip the hour from 02:00 on this day.
    rows = spark.sql("select timestamp_ntz'2026-03-08 01:30:00' a, timestamp_ntz'2026-03-08 03:10:00.5' b")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            row = rows.select(microseconds_between("a", "b"), hour_of("b")).first()
            assert tuple(row) == (6_000_500_000, datetime.datetime(2026, 3, 8, 3))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_day_without_stays_replaces_stale_scores(spark, sf0001, tmp_path):
    old = spark.createDataFrame([(1000, 99.0, datetime.date(2020, 1, 1))], "neighbourhood_id long, score double, date date")
    old = old.select("neighbourhood_id", F.col("score").cast(dict(scoring.daily_scores_documented(spark, sf0001).dtypes)["score"]), "date")
    scoring.write_daily_score_log(old, str(tmp_path / "log"))
    assert scoring.score_log_for_date(spark, sf0001, "2020-01-01", str(tmp_path / "log")).count() == 0
