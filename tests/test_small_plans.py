"""Results that later steps join are written first: their plans hold no outlines."""

from exposcore.operators import spatial
from exposcore.operators.landuse import AREA_KEY, area_ratios
from exposcore.plans import tuning
from exposcore.sources import schemas, tables
from tests.builders import area, box, point, polygon, write_tables

MAP = {
    "neighbourhoods": [area(1, osm_id=10)],
    "osm_polygons": [polygon(10, box(0, 0, 100, 100)), polygon(20, box(5, 5, 15, 15), building="yes"), polygon(30, box(50, 50, 60, 60), leisure="park")],
    "osm_points": [point(7, 10, 10, shop="bakery")],
    "reports": [],
}


def _plan(df):
    return df._jdf.queryExecution().analyzed().toString()


def test_ratios_and_compared_settings_leave_the_joins_behind(spark, tmp_path):
    src = write_tables(spark, str(tmp_path / "src"), **MAP)
    prepared = spatial.prepare_polygons(spark.createDataFrame(MAP["osm_polygons"], schemas.OSM_POLYGONS))
    ids = spark.createDataFrame([(10,)], f"{AREA_KEY} long")
    ratios = area_ratios(ids, tables.materialize(prepared), tables.read_osm_points(spark, src))
    assert [tuple(r) for r in ratios.collect()] == [(10, 100, 0, 0, 0.5)]
    for found in (ratios, tuning.compare_scoring_settings(spark, src, [tuning.BASE])):
        assert "edges" not in _plan(found)
