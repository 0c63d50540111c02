"""Land-use jobs on the test tables against a brute-force version in plain
Python, with containment decided by JTS."""

import math

import pytest

from exposcore.functions import tags
from exposcore.operators import landuse
from exposcore.plans import areas
from exposcore.sources import tables
from tests import jts as J


def _outdoor(r) -> bool:
    if r["building"] is not None or r["boundary"] is not None:
        return False
    lists = tags.outdoor_lists(False)
    if any(r[k] in v for k, v in lists.items() if r[k] is not None):
        return True
    if r["landuse"] is not None and r["landuse"].startswith("greenfield"):
        return True
    return r["natural"] is not None


class World:
    def __init__(self, spark, src):
        self.jts = J.Jts(spark)
        rows = tables.read_osm_polygons(spark, src).dropDuplicates(["osm_id", "part"]).collect()
        self.polys = [r for r in rows if J.valid(r["rings"])]
        self.geom = {(r["osm_id"], r["part"]): (self.jts.polygon(r["rings"]), J.bbox(r["rings"])) for r in self.polys}
        self.small = landuse.small_areas(tables.read_neighbourhoods(spark, src)).collect()
        self.points = tables.read_osm_points(spark, src).dropDuplicates(["osm_id"]).collect()

    def within(self, a, b) -> bool:
        ga, ba = self.geom[(a["osm_id"], a["part"])]
        gb, bb = self.geom[(b["osm_id"], b["part"])]
        return J.box_inside(ba, bb) and ga.within(gb)

    def area_rows(self, osm):
        return [p for p in self.polys if p["osm_id"] == osm]


@pytest.fixture(scope="module", params=["sf001", "odd"])
def world(request, spark):
    src = request.getfixturevalue(request.param)
    return src, World(spark, src)


def test_nested_outdoor_pairs_and_outermost(spark, world):
    src, w = world
    cands = [p for p in w.polys if _outdoor(p)]
    want_pairs, want_outer = set(), {}
    for a in w.small:
        rows = w.area_rows(a["area_osm_id"])
        bel = [c for c in cands if any(
            w.within(c, ar) and c["osm_id"] != ar["osm_id"] and c["way_area"] != ar["way_area"] for ar in rows)]
        children = set()
        for par in bel:
            kids = [ch for ch in bel if ch["osm_id"] != par["osm_id"] and ch["way_area"] != par["way_area"] and w.within(ch, par)]
            for ch in kids:
                want_pairs.add((a["neighbourhood_id"], par["osm_id"], ch["osm_id"]))
                children.add(ch["osm_id"])
            if not kids:
                want_pairs.add((a["neighbourhood_id"], par["osm_id"], None))
        for c in bel:
            if c["osm_id"] not in children:
                key = (a["neighbourhood_id"], c["osm_id"])
                want_outer[key] = max(want_outer.get(key, -math.inf), c["way_area"])
    got_pairs = {tuple(r) for r in areas.nested_outdoor_pairs(spark, src).collect()}
    assert got_pairs == want_pairs
    got_outer = {(r[0], r[1]): r[2] for r in areas.outermost_outdoors(spark, src).collect()}
    assert got_outer == want_outer


def test_classify_and_indoor_areas(spark, world):
    src, w = world
    jts = w.jts
    pois = [p for p in w.points if any(p[k] is not None for k in tags.POI_KEYS)]
    buildings = [p for p in w.polys if p["building"] is not None]
    poi_count = {}
    for b in buildings:
        g, box = w.geom[(b["osm_id"], b["part"])]
        poi_count[(b["osm_id"], b["part"])] = len({
            p["osm_id"] for p in pois
            if box[0] <= p["x"] <= box[2] and box[1] <= p["y"] <= box[3] and jts.point(p["x"], p["y"]).within(g)})
    want, want_indoor = set(), {}
    for a in w.small:
        rows = w.area_rows(a["area_osm_id"])
        inside = [b for b in buildings if any(w.within(b, ar) for ar in rows)]
        house = {(b["osm_id"], b["part"]) for b in inside
                 if b["building"] in tags.RESIDENTIAL_BUILDINGS or poi_count[(b["osm_id"], b["part"])] == 0}
        house_ids = {k[0] for k in house}
        h = [b for b in inside if (b["osm_id"], b["part"]) in house]
        c = [b for b in inside if b["osm_id"] not in house_ids]
        for b in h:
            want.add((a["neighbourhood_id"], b["osm_id"], b["part"], "house"))
        for b in c:
            want.add((a["neighbourhood_id"], b["osm_id"], b["part"], "commercial"))
        H, C = sum(b["way_area"] for b in h), sum(b["way_area"] for b in c)
        both = bool(h) and bool(c)
        want_indoor[a["neighbourhood_id"]] = (
            len(h), len(c), math.floor(H * len(c)) if both else 0, math.floor(C * len(h)) if both else 0)
    got = {(r["neighbourhood_id"], r["osm_id"], r["part"], r["class"]) for r in areas.classify_buildings(spark, src).collect()}
    assert got == want
    got_indoor = {r[0]: tuple(r[1:]) for r in areas.indoor_areas(spark, src).collect()}
    assert got_indoor == want_indoor


def test_hierarchy_and_flags(spark, world):
    src, w = world
    div = [p for p in w.polys if p["place"] in tags.ADMIN_PLACES or p["boundary"] in tags.ADMIN_BOUNDARIES]
    seeds = set()
    for r in tables.read_neighbourhoods(spark, src).collect():
        try:
            seeds.add(int(r["osm_id"].strip()))
        except (AttributeError, ValueError):
            pass

    def children(osm):
        out = set()
        for pr in w.area_rows(osm):
            for d in div:
                if d["osm_id"] != pr["osm_id"] and d["way_area"] != pr["way_area"] and w.within(d, pr):
                    out.add(d["osm_id"])
        return out

    found, frontier, edges = set(seeds), set(seeds), set()
    while frontier:
        nxt = set()
        for p in frontier:
            for c in children(p):
                edges.add((p, c))
                if c not in found:
                    nxt.add(c)
        found |= nxt
        frontier = nxt
    assert {tuple(r) for r in areas.area_hierarchy(spark, src).collect()} == edges
    parents = {p for p, _ in edges}
    big = {}
    for d in div:
        big[d["osm_id"]] = big.get(d["osm_id"], True) and d["place"] is None
    want = {o: (o in parents, big.get(o)) for o in found}
    got = {r["osm_id"]: (r["has_children"], r["is_big"]) for r in areas.area_has_children(spark, src).collect()}
    assert got == want

    direct = {(p, d) for p, d in edges if not any((p, x) in edges and (x, d) in edges for x in found)}
    assert {tuple(r) for r in areas.direct_parents(spark, src).collect()} == direct
    depth = {}

    def longest(o, seen=()):
        if o not in depth:
            ups = [p for p, d in direct if d == o and p not in seen]
            depth[o] = 0 if not ups else 1 + max(longest(p, seen + (o,)) for p in ups)
        return depth[o]

    want_depths = {o: (longest(o), len({p for p, d in edges if d == o})) for o in found}
    got_depths = {r["osm_id"]: (r["depth"], r["ancestors"]) for r in areas.area_depths(spark, src).collect()}
    assert got_depths == want_depths
