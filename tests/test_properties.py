"""Properties: the grid join against a brute-force rule on random boxes,
ratio bounds, and independence from the number of partitions."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st_

from exposcore.operators import spatial
from exposcore.plans import areas, scoring
from exposcore.sources import schemas
from tests.builders import box, polygon

coords = st_.integers(min_value=-5000, max_value=5000)
sizes = st_.sampled_from([1, 3, 10, 40, 250, 1000, 4000])
boxes = st_.lists(st_.tuples(coords, coords, sizes, sizes), min_size=2, max_size=25)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(boxes)
def test_grid_join_equals_brute_force_on_random_boxes(spark, specs):
    rows = [polygon(i + 1, box(x, y, x + w, y + h)) for i, (x, y, w, h) in enumerate(specs)]
    p = spatial.prepare_polygons(spark.createDataFrame(rows, schemas.OSM_POLYGONS))
    got = {(r["i_osm_id"], r["c_osm_id"]) for r in spatial.polygons_within(p, p).collect()}
    want = set()
    for i, (x, y, w, h) in enumerate(specs):
        for j, (u, v, s, t) in enumerate(specs):
            if x >= u and y >= v and x + w <= u + s and y + h <= v + t:
                want.add((i + 1, j + 1))
    assert got == want


def test_ratios_lie_between_the_weights(spark, sf001, odd):
    for src in (sf001, odd):
        for documented in (False, True):
            for r in areas.area_ratios(spark, src, documented=documented).collect():
                assert r["ratio"] is None or 0.25 <= r["ratio"] <= 0.5


def test_stays_do_not_depend_on_partitioning(spark, odd):
    prev = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "23"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(map(tuple, scoring.stays(spark, odd).collect()), key=str))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", prev)
    assert results[0] == results[1]
