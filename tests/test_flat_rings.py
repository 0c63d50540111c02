"""Closed rings without height do not stop the polygon jobs."""

from pyspark.sql import functions as F

from exposcore.functions.geometry import hole_points_sql, interior_point_sql


def test_points_of_flat_and_ordinary_rings(spark):
    square = [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0), (0.0, 0.0)]
    flat = [(1.0, 2.0), (2.0, 2.0), (3.0, 2.0), (1.0, 2.0)]
    hole = [(1.0, 1.0), (2.0, 1.0), (2.0, 2.0), (1.0, 1.0)]
    rows = spark.createDataFrame([(1, [flat]), (2, [square]), (3, [square, flat, hole])], "id int, rings array<array<struct<x:double,y:double>>>")
    got = {r["id"]: r for r in rows.select("id", F.expr(interior_point_sql()).alias("inside"), F.expr(hole_points_sql()).alias("holes")).collect()}
    assert tuple(got[1]["inside"]) == (2.0, 2.0) and tuple(got[2]["inside"]) == (2.0, 2.0)
    assert got[1]["holes"] == [] and len(got[3]["holes"]) == 1
