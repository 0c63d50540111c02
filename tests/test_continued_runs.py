"""Runs that go on from the last one, and registry and links that become current together."""

import datetime

import pytest
from pyspark.sql import functions as F

from exposcore.plans import registry
from exposcore.sources import schemas, tables
from tests.builders import area, box, polygon, reports_from_sequences, write_tables

# Made up: area 1 and the city 9 are registered, the county inside the city is not.
MAP = [
    polygon(-9, box(0, 0, 100, 100), name="city", boundary="administrative"),
    polygon(11, box(10, 10, 30, 30), name="old town", place="neighbourhood"),
    polygon(12, box(40, 40, 60, 60), name="harbour", place="neighbourhood"),
    polygon(21, box(12, 12, 14, 14), leisure="park"),
    polygon(22, box(42, 42, 45, 45), building="house"),
]


@pytest.fixture
def source(spark, tmp_path):
    first = datetime.datetime(2024, 1, 1, 8)
    rows = reports_from_sequences({1: [1, 1, 1, 1]}, first) + [(10 + i, None, None, 2, 1, datetime.datetime(2024, 1, 2, 8, 15 * i)) for i in range(3)]
    # Arrives later: the first breaks up the stay of user 2, the others are a new day.
    late = [(20, None, None, 2, 77, datetime.datetime(2024, 1, 2, 8, 20))] + [(21 + i, None, None, 1, 1, datetime.datetime(2024, 1, 4, 8, 15 * i)) for i in range(3)]
    src = write_tables(
        spark, str(tmp_path / "src"), reports=rows + late, neighbourhoods=[area(1, 11), area(9, -9, is_big=True)],
        osm_polygons=MAP, osm_points=[], area_links=[(1, 9, 555)],
    )
    return src, tables.read_reports(spark, src)


def log(spark, state):
    return {(r["neighbourhood_id"], r["date"].day): r["run"] for r in registry.daily_log(spark, state).collect()}


def read(spark, state, name):
    return sorted(map(tuple, tables.read_snapshot(spark, f"{state}/{name}").collect()), key=str)


def test_second_run_goes_on_from_the_first(spark, source, tmp_path, monkeypatch):
    src, reports = source
    state = str(tmp_path / "state")
    registry.continue_analysis(spark, src, state, reports.filter("id < 20"))
    assert log(spark, state) == {(1, 1): 1, (1, 2): 1}
    areas, links = read(spark, state, "neighbourhoods"), read(spark, state, "area_links")
    assert len(areas) == 3 and len(links) == 2

    # Stopped after everything is written but before it is committed.
    def stop(self, notes=None):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(tables.Release, "commit", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            registry.continue_analysis(spark, src, state, reports)
    assert log(spark, state) == {(1, 1): 1, (1, 2): 1}
    assert read(spark, state, "neighbourhoods") == areas and read(spark, state, "area_links") == links

    registry.continue_analysis(spark, src, state, reports)
    # The first day is untouched, the second lost its only stay, the fourth is new.
    assert log(spark, state) == {(1, 1): 1, (1, 4): 2}
    assert read(spark, state, "neighbourhoods") == areas and read(spark, state, "area_links") == links
    registry.continue_analysis(spark, src, state, reports)
    assert log(spark, state) == {(1, 1): 1, (1, 4): 2}


def test_stopped_refresh_leaves_registry_and_links_as_they_were(spark, source, tmp_path, monkeypatch):
    src, _ = source
    out = str(tmp_path / "out")
    first = registry.Refresh(spark, src, out)
    before = read(spark, out, "neighbourhoods")
    write = tables.Release.write

    def stop_at_links(self, df, table):
        if table == "area_links":
            raise RuntimeError("stopped")
        return write(self, df.withColumn("live_count", F.lit(5)), table)

    monkeypatch.setattr(tables.Release, "write", stop_at_links)
    with pytest.raises(RuntimeError, match="stopped"):
        registry.Refresh(spark, src, out)
    assert read(spark, out, "neighbourhoods") == before and first.registry.count() == 3


def test_documented_run_clears_days_without_stays(spark, source, tmp_path):
    src, reports = source
    out = str(tmp_path / "out")
    rows = registry.run_analysis_documented(spark, src, out)
    assert {r["date"].day for r in rows.collect()} == {1, 4}
    fewer = write_tables(spark, str(tmp_path / "fewer"), reports=[tuple(r) for r in reports.filter("id < 10").collect()], neighbourhoods=[area(1, 11)], osm_polygons=MAP, osm_points=[], area_links=[])
    assert {r["date"].day for r in registry.run_analysis_documented(spark, fewer, out).collect()} == {1}


def test_two_runs_equal_one(spark, sf001, tmp_path):
    reports = tables.read_reports(spark, sf001)
    low, high = reports.agg(F.min("id"), F.max("id")).first()
    state = str(tmp_path / "state")
    registry.continue_analysis(spark, sf001, state, reports.filter(F.col("id") <= (low + high) // 2))
    got = registry.continue_analysis(spark, sf001, state, reports)
    want = registry.run_analysis_documented(spark, sf001, str(tmp_path / "whole"))
    assert sorted(map(tuple, got.drop("run").collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert {r["run"] for r in got.select("run").distinct().collect()} <= {1, 2}


def test_names_of_the_databases(spark):
    rows = spark.createDataFrame([(1, 2, 3)], "CHILDSID long, Id long, parentsid long")
    assert tables.conform(rows, "area_links").first().asDict() == {"id": 2, "parent_id": 3, "child_id": 1}
    with pytest.raises(ValueError, match="ChildParents has no column ParentsId"):
        tables.conform(rows.drop("parentsid"), "area_links")
    assert schemas.DATABASE_TABLES["reports"] == "Reports"
