"""Home detection and context factors."""

import datetime

from pyspark.sql import functions as F

from exposcore.operators import context
from exposcore.sources import schemas
from tests.builders import area


def _reports(spark, rows):
    return spark.createDataFrame(rows, schemas.REPORTS)


def test_home_is_the_area_of_most_night_reports(spark):
    start = datetime.datetime(2024, 1, 1, 22, 0)  # a Monday night
    rows = []
    for k in range(12):  # three hours at night in area 7
        rows.append((k + 1, None, None, 1, 7, start + datetime.timedelta(minutes=15 * k)))
    for k in range(12):  # daytime in area 3 does not count
        rows.append((100 + k, None, None, 1, 3, datetime.datetime(2024, 1, 2, 12, 0) + datetime.timedelta(minutes=15 * k)))
    got = [tuple(r) for r in context.homes(_reports(spark, rows)).collect()]
    assert got == [(1, datetime.date(2024, 1, 1), 7)]
    away = context.stays_away_from_home(_reports(spark, rows))
    assert {r["neighbourhood_id"] for r in away.collect()} == {3}


def test_rush_hour_counts_more_than_night(spark):
    rows = []
    rush = datetime.datetime(2024, 1, 2, 8, 0)   # Tuesday 08:00
    night = datetime.datetime(2024, 1, 2, 23, 0)
    for k in range(3):
        rows.append((k + 1, None, None, 1, 1, rush + datetime.timedelta(minutes=15 * k)))
        rows.append((k + 10, None, None, 2, 2, night + datetime.timedelta(minutes=15 * k)))
    from exposcore.operators import stays as st

    s = st.stays(_reports(spark, rows), daily=True)
    registry = spark.createDataFrame([area(1, ratio=1.0), area(2, ratio=1.0)], schemas.NEIGHBOURHOODS)
    got = {r["neighbourhood_id"]: r["score"] for r in context.adjusted_daily_scores(s, registry).collect()}
    assert got == {1: 1.25, 2: 0.75}
    cond = spark.createDataFrame([(1, rush, 2.0)], "neighbourhood_id long, hour_start timestamp_ntz, factor double")
    got = {r["neighbourhood_id"]: r["score"] for r in context.adjusted_daily_scores(s, registry, cond).collect()}
    assert got == {1: 2.5, 2: 0.75}
    assert s.filter(F.col("reports") == 3).count() == 2
