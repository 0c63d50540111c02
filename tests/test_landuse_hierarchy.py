"""Land use, ratios and hierarchy on hand-computed maps."""

import os

import pytest
from pyspark.sql import functions as F

from exposcore.plans import areas, registry
from exposcore.sources import schemas, tables
from tests.builders import area, box, point, polygon, write_tables

AREA = polygon(10, box(0, 0, 100, 100), place="neighbourhood")
BUILDINGS = [
    polygon(101, box(0, 0, 10, 10), building="house"),
    polygon(102, box(20, 0, 30, 20), building="yes"),
    polygon(103, box(40, 0, 50, 30), building="retail"),
    polygon(104, box(60, 0, 80, 20), building="yes"),
    polygon(105, box(60, 30, 70, 40), building="apartments"),
    polygon(106, box(95, 95, 105, 105), building="house"),
]
OUTDOORS = [
    polygon(201, box(0, 50, 40, 90), leisure="park"),
    polygon(202, box(5, 55, 15, 65), leisure="playground"),
    polygon(203, box(30, 80, 50, 100), natural="wood"),
    polygon(204, box(60, 50, 70, 60), landuse="orchard"),
    polygon(205, box(80, 50, 90, 60), leisure="garden"),
    polygon(206, box(80, 50, 90, 60), landuse="grass"),
    polygon(207, box(80, 70, 90, 80), leisure="park", boundary="protected_area"),
]
POINTS = [
    point(1, 5, 5, shop="bakery"),
    point(2, 25, 5),
    point(3, 40, 10, shop="kiosk"),
    point(4, 70, 10, amenity="cafe"),
    point(5, 65, 35, office="company"),
]


def _land(spark, tmp_path, buildings=BUILDINGS, outdoors=OUTDOORS):
    return write_tables(
        spark, str(tmp_path),
        osm_polygons=[AREA] + buildings + outdoors,
        osm_points=POINTS,
        neighbourhoods=[area(1, osm_id=10, is_big=False)],
        area_links=[],
    )


def _ratio_row(spark, src, documented):
    r = areas.area_ratios(spark, src, documented=documented).collect()
    assert len(r) == 1
    return r[0]


def test_applied_ratio(spark, tmp_path):
    r = _ratio_row(spark, _land(spark, tmp_path), False)
    assert (r["outdoor_area"], r["house_area"], r["commercial_area"]) == (2200, 1200, 1500)
    assert r["ratio"] == pytest.approx(1835 / 4900)


def test_documented_ratio(spark, tmp_path):
    r = _ratio_row(spark, _land(spark, tmp_path), True)
    assert (r["outdoor_area"], r["house_area"], r["commercial_area"]) == (2300, 600, 500)
    assert r["ratio"] == pytest.approx(1455 / 3400)


def test_building_classes(spark, tmp_path):
    src = _land(spark, tmp_path)
    got = {(r["osm_id"], r["class"]) for r in areas.classify_buildings(spark, src).collect()}
    assert got == {(101, "house"), (102, "house"), (103, "house"), (104, "commercial"), (105, "commercial")}
    straddling = {(r["osm_id"]) for r in areas.straddling_buildings(spark, src).collect()}
    assert straddling == {106}


def test_ratio_without_commercial_buildings(spark, tmp_path):
    src = _land(spark, tmp_path, buildings=BUILDINGS[:3])
    assert _ratio_row(spark, src, False)["ratio"] == pytest.approx(0.5)
    assert _ratio_row(spark, src, True)["ratio"] == pytest.approx(1330 / 2900)


def test_ratio_without_features_is_null(spark, tmp_path):
    src = _land(spark, tmp_path, buildings=[], outdoors=[])
    assert _ratio_row(spark, src, False)["ratio"] is None
    assert _ratio_row(spark, src, True)["ratio"] is None


def test_outermost_outdoors(spark, tmp_path):
    got = {(r["osm_id"], r["way_area"]) for r in areas.outermost_outdoors(spark, _land(spark, tmp_path)).collect()}
    assert got == {(201, 1600.0), (203, 400.0), (205, 100.0), (206, 100.0)}


HIERARCHY = [
    polygon(-1, box(0, 0, 1000, 1000), name="Country", boundary="administrative"),
    polygon(-2, box(0, 0, 500, 500), name="Province", boundary="administrative"),
    polygon(10, box(0, 0, 100, 100), name="Quarter", place="neighbourhood"),
    polygon(11, box(600, 600, 700, 700), name="County", place="county"),
    polygon(12, box(0, 0, 1000, 1000), boundary="postal_code"),
    polygon(13, box(450, 450, 550, 550), place="suburb"),
]


def _hierarchy_src(spark, folder, registry_rows=None, links=None):
    os.makedirs(folder, exist_ok=True)
    return write_tables(
        spark, folder,
        osm_polygons=HIERARCHY,
        osm_points=[],
        neighbourhoods=registry_rows or [area(1, osm_id=-1, is_big=True, name="Country")],
        area_links=links or [],
    )


def test_hierarchy_edges_and_flags(spark, tmp_path):
    src = _hierarchy_src(spark, str(tmp_path / "src"))
    edges = {tuple(r) for r in areas.area_hierarchy(spark, src).collect()}
    assert edges == {(-1, -2), (-1, 10), (-1, 11), (-2, 10)}
    flags = {r["osm_id"]: (r["has_children"], r["is_big"]) for r in areas.area_has_children(spark, src).collect()}
    assert flags == {-1: (True, True), -2: (True, True), 10: (False, False), 11: (False, False)}
    direct = {tuple(r) for r in areas.direct_parents(spark, src).collect()}
    assert direct == {(-1, -2), (-2, 10), (-1, 11)}
    depth = {r["osm_id"]: (r["depth"], r["ancestors"]) for r in areas.area_depths(spark, src).collect()}
    assert depth == {-1: (0, 0), -2: (1, 1), 10: (2, 2), 11: (1, 1)}


def test_refresh_registers_once_and_reruns_change_nothing(spark, tmp_path):
    src = _hierarchy_src(spark, str(tmp_path / "src"))
    first = registry.Refresh(spark, src, str(tmp_path / "out1"))
    rows = {r["osm_id"]: r for r in first.registry.collect()}
    assert set(rows) == {"-1", "-2", "10", "11"}
    assert rows["-2"]["is_relation"] and not rows["10"]["is_relation"]
    assert rows["10"]["ratio"] is None and rows["11"]["ratio"] is None
    assert len({r["id"] for r in rows.values()}) == 4
    links = {tuple(r) for r in first.links.collect()}
    ids = {k: v["id"] for k, v in rows.items()}
    assert links == {(ids["-1"], ids["-2"]), (ids["-1"], ids["10"]), (ids["-1"], ids["11"]), (ids["-2"], ids["10"])}

    again = _hierarchy_src(
        spark, str(tmp_path / "src2"),
        registry_rows=[tuple(r) for r in first.registry.collect()],
        links=[(k, p, c) for k, (p, c) in enumerate(sorted(links))],
    )
    second = registry.Refresh(spark, again, str(tmp_path / "out2"))
    cols = schemas.NEIGHBOURHOODS.fieldNames()
    assert sorted(map(tuple, second.registry.select(*cols).collect())) == sorted(map(tuple, first.registry.select(*cols).collect()))
    assert {tuple(r) for r in second.links.collect()} == links


def test_snapshots_keep_the_previous_one(spark, tmp_path):
    folder = str(tmp_path / "t")
    df1 = spark.createDataFrame([(1,)], "a int")
    tables.write_snapshot(df1, folder)
    tables.write_snapshot(spark.createDataFrame([(2,)], "a int"), folder)
    assert [r[0] for r in tables.read_snapshot(spark, folder).collect()] == [2]
    # A stopped write leaves a folder without a commit marker; it is never read.
    os.makedirs(os.path.join(folder, "snapshot-99999999T999999999999-stopped"))
    assert [r[0] for r in tables.read_snapshot(spark, folder).collect()] == [2]


def test_partial_overlaps_counted_by_shared_surface(spark, tmp_path):
    outdoors = OUTDOORS + [polygon(208, box(90, 10, 110, 20), leisure="park")]
    src = _land(spark, tmp_path, outdoors=outdoors)
    r = areas.partial_overlap_outdoor_area(spark, src).collect()[0]
    # 201 (1600), 203 (400), 205 (100), 206 (100) inside; 208 straddles: 10 x 10 inside.
    assert r["features"] == 5 and r["partial_features"] == 1
    assert r["inside_area"] == pytest.approx(2300.0)
    # 201 and 203 share 10 x 10; 205 and 206 are copies sharing 100.
    assert r["shared_area"] == pytest.approx(200.0)
    assert r["outdoor_area"] == 2100
