"""Approximate queries within their error bounds, quarantine and numbering."""

import math

import pytest
from pyspark.sql import functions as F

from exposcore.operators import hierarchy
from exposcore.plans import ingest, scoring
from exposcore.sources import tables


def test_approx_stay_length_quantiles_rank_bounds(spark, sf001):
    stays = scoring.stays(spark, sf001).collect()
    lengths = {}
    for s in stays:
        lengths.setdefault(s["neighbourhood_id"], []).append(s["reports"])
    for r in scoring.approx_stay_length_quantiles(spark, sf001).collect():
        values = sorted(lengths[r["neighbourhood_id"]])
        n = len(values)
        assert r["stays"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_quarantine_reasons(spark, odd, tmp_path):
    out = str(tmp_path / "ingest")
    clean = ingest.ingest_reports(spark, odd, out)
    q = tables.read_snapshot(spark, f"{out}/reports_quarantine")
    reasons = {r["reason"] for r in q.collect()}
    assert reasons <= {"no user", "no time"}
    assert q.filter(F.col("user_id").isNull() & (F.col("reason") != "no user")).count() == 0
    assert clean.filter(F.col("user_id").isNull() | F.col("ts").isNull()).count() == 0
    assert clean.count() == clean.select("id").distinct().count()


def test_consecutive_ids_are_dense_and_ordered(spark):
    prev = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(0, 500).select((F.col("id") * 37 % 1000).alias("osm_id"))
        rows = sorted((r["osm_id"], r["id"]) for r in hierarchy.consecutive_ids(df, "osm_id", 100).collect())
        assert [i for _, i in rows] == list(range(101, 601))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", prev)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_broken_polygons_are_quarantined(spark, odd, tmp_path):
    from tests import jts as J

    out = str(tmp_path / "polygons")
    clean = {(r["osm_id"], r["part"]) for r in ingest.ingest_osm_polygons(spark, odd, out).collect()}
    quarantined = {(r["osm_id"], r["part"]) for r in tables.read_snapshot(spark, f"{out}/osm_polygons_quarantine").collect()}
    rows = tables.read_osm_polygons(spark, odd).dropDuplicates(["osm_id", "part"]).collect()
    assert clean == {(r["osm_id"], r["part"]) for r in rows if J.valid(r["rings"])}
    assert quarantined == {(r["osm_id"], r["part"]) for r in rows if not J.valid(r["rings"])}
