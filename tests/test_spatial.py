"""Containment joins: hand-made cases and brute force against JTS."""

import math
import random

import pytest
from pyspark.sql import functions as F

from exposcore.operators import landuse, spatial
from exposcore.plans import areas
from exposcore.sources import schemas, tables
from tests import jts as J


def _box(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]


U_SHAPE = [(0, 0), (30, 0), (30, 30), (20, 30), (20, 10), (10, 10), (10, 30), (0, 30), (0, 0)]
RING_WITH_HOLE = [_box(0, 0, 30, 30), _box(10, 10, 20, 20)[::-1]]

POLYGON_CASES = [
    ("shares edges", [_box(0, 0, 30, 10)], "U", True),
    ("crosses the notch", [_box(5, 20, 25, 25)], "U", False),
    ("is the notch", [_box(10, 10, 20, 30)], "U", False),
    ("covers the hole", [_box(5, 5, 25, 25)], "RING", False),
    ("is the hole", [_box(10, 10, 20, 20)], "RING", False),
    ("is itself", RING_WITH_HOLE, "RING", True),
]
POINT_CASES = [
    ("ray along a hole edge", 5, 10, "RING", True),
    ("in the hole", 15, 15, "RING", False),
    ("on an edge", 10, 15, "RING", False),
]


def _poly_row(osm_id, name, rings, shift):
    pts = [[{"x": float(x + shift), "y": float(y + shift)} for x, y in r] for r in rings]
    return (osm_id, 0, name, 1.0, pts) + (None,) * 8


@pytest.mark.parametrize("shift", [0, -1000])
def test_hand_made_containment(spark, shift):
    containers = {"U": [U_SHAPE], "RING": RING_WITH_HOLE}
    ids = {name: i + 1 for i, name in enumerate(containers)}
    crows = [_poly_row(ids[n], n, r, shift) for n, r in containers.items()]
    irows = [_poly_row(100 + i, label, rings, shift) for i, (label, rings, _, _) in enumerate(POLYGON_CASES)]
    c = spatial.prepare_polygons(spark.createDataFrame(crows, schemas.OSM_POLYGONS))
    i = spatial.prepare_polygons(spark.createDataFrame(irows, schemas.OSM_POLYGONS))
    got = {(r["i_name"], r["c_osm_id"]) for r in spatial.polygons_within(i, c).collect()}
    for label, _, container, expected in POLYGON_CASES:
        assert ((label, ids[container]) in got) == expected, label
    prow = [(200 + k, float(x + shift), float(y + shift), label) + (None,) * 7 for k, (label, x, y, _, _) in enumerate(POINT_CASES)]
    p = spatial.prepare_points(spark.createDataFrame(prow, schemas.OSM_POINTS))
    gotp = {(r["i_amenity"], r["c_osm_id"]) for r in spatial.points_within(p, c).collect()}
    for label, _, _, container, expected in POINT_CASES:
        assert ((label, ids[container]) in gotp) == expected, label


def _polygons(spark, src):
    rows = tables.read_osm_polygons(spark, src).dropDuplicates(["osm_id", "part"]).collect()
    return [r for r in rows if J.valid(r["rings"])]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_polygons_within_matches_jts(spark, request, which):
    src = request.getfixturevalue(which)
    jts = J.Jts(spark)
    polys = _polygons(spark, src)
    geoms = {(r["osm_id"], r["part"]): (jts.polygon(r["rings"]), J.bbox(r["rings"])) for r in polys}
    want = set()
    for c in (r for r in polys if r["place"] == "neighbourhood"):
        cg, cb = geoms[(c["osm_id"], c["part"])]
        for key, (g, b) in geoms.items():
            if key != (c["osm_id"], c["part"]) and J.box_inside(b, cb) and g.within(cg):
                want.add((c["osm_id"], c["part"]) + key)
    got = {tuple(r) for r in areas.polygons_within(spark, src).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_points_within_matches_jts(spark, request, which):
    src = request.getfixturevalue(which)
    jts = J.Jts(spark)
    buildings = [r for r in _polygons(spark, src) if r["building"] is not None]
    points = tables.read_osm_points(spark, src).dropDuplicates(["osm_id"]).collect()
    want = set()
    for b in buildings:
        g, box = jts.polygon(b["rings"]), J.bbox(b["rings"])
        for p in points:
            if box[0] <= p["x"] <= box[2] and box[1] <= p["y"] <= box[3] and jts.point(p["x"], p["y"]).within(g):
                want.add((p["osm_id"], b["osm_id"], b["part"]))
    got = {tuple(r) for r in areas.points_within(spark, src).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_straddling_buildings_match_jts(spark, request, which):
    src = request.getfixturevalue(which)
    jts = J.Jts(spark)
    polys = _polygons(spark, src)
    by_osm = {}
    for r in polys:
        by_osm.setdefault(r["osm_id"], []).append(r)
    small = landuse.small_areas(tables.read_neighbourhoods(spark, src)).collect()
    want = set()
    buildings = [r for r in polys if r["building"] is not None]
    for area in small:
        rows = by_osm.get(area["area_osm_id"], [])
        ageoms = [(jts.polygon(a["rings"]), J.bbox(a["rings"])) for a in rows]
        for b in buildings:
            bg, bb = jts.polygon(b["rings"]), J.bbox(b["rings"])
            near = [(g, box) for g, box in ageoms if J.boxes_meet(bb, box)]
            if not near:
                continue
            meets = any(bg.relate(g, "T********") for g, _ in near)
            inside = any(bg.within(g) for g, _ in near)
            if meets and not inside:
                want.add((area["neighbourhood_id"], b["osm_id"], b["part"]))
    got = {tuple(r) for r in areas.straddling_buildings(spark, src).collect()}
    assert got == want


def test_no_nested_loop_in_spatial_joins(spark, sf001):
    plan = areas.polygons_within(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    plan = areas.points_within(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_containment_joins_broadcast_no_features(spark, sf001):
    """Their files are small enough to broadcast, but rows per cell and outlines are many times larger."""
    for job in (areas.points_within, areas.building_poi_counts, areas.polygons_within):
        assert "BroadcastHashJoin" not in job(spark, sf001)._jdf.queryExecution().executedPlan().toString()


def test_outermost_features_are_found_without_broadcasts(spark, sf001):
    _, belonging, pairs = areas._outdoor(spark, sf001)
    outermost = landuse.outermost_outdoors(belonging, pairs)
    assert "BroadcastHashJoin" not in outermost._jdf.queryExecution().executedPlan().toString()


def test_outline_with_many_edges_matches_jts(spark):
    """A jagged star with a jagged hole, cut into many strips, against features in and across its border."""
    rng = random.Random(7)

    def star(points, low, high):
        turns = [2 * math.pi * k / points for k in range(points)]
        ring = [(r * math.cos(t), r * math.sin(t)) for t in turns for r in [rng.uniform(low, high)]]
        return ring + ring[:1]

    shape = [star(2000, 700, 1000), star(600, 200, 300)[::-1]]
    rows = [_poly_row(1, "star", shape, 0)]
    for k in range(300):
        x, y, size = rng.uniform(-1000, 1000), rng.uniform(-1000, 1000), rng.choice([2, 20, 200, 900])
        ring = [(x, y), (x + size, y + size / 3), (x + size / 2, y + size), (x, y)]
        rows.append(_poly_row(2 + k, "triangle", [ring], 0))
    rows.append(_poly_row(900, "hole's surroundings", [_box(-400, -400, 400, 400)], 0))
    p = spatial.prepare_polygons(spark.createDataFrame(rows, schemas.OSM_POLYGONS)).cache()
    assert p.filter("osm_id = 1").first()["strips"] > 10
    jts = J.Jts(spark)
    shapes = {r["osm_id"]: jts.polygon(r["rings"]) for r in p.collect()}
    want = {i for i, g in shapes.items() if g.within(shapes[1])}
    assert 20 < len(want) < 290
    assert {r["i_osm_id"] for r in spatial.polygons_within(p, p.filter("osm_id = 1")).collect()} == want
    few = p.filter("osm_id between 2 and 60")
    meets = {i for i, g in shapes.items() if 2 <= i <= 60 and g.relate(shapes[1], "T********")}
    assert {r["i_osm_id"] for r in spatial.polygons_overlapping(few, p.filter("osm_id = 1")).collect()} == meets
    spots = [(k, rng.uniform(-1000, 1000), rng.uniform(-1000, 1000)) + (None,) * 8 for k in range(2000)]
    got = spatial.points_within(spatial.prepare_points(spark.createDataFrame(spots, schemas.OSM_POINTS)), p.filter("osm_id = 1"))
    assert {r["i_osm_id"] for r in got.collect()} == {k for k, x, y, *_ in spots if jts.point(x, y).within(shapes[1])}
    p.unpersist()


def test_outlines_are_fetched_after_the_box_test(spark, sf0001):
    p = tables.materialize(spatial.prepare_polygons(tables.read_osm_polygons(spark, sf0001)))
    plan = spatial._fitting(p, p, [])._jdf.queryExecution().executedPlan().toString()
    assert "edges" not in plan and "rings" not in plan
