"""Reading text dumps of the databases; all rows are made up."""

import pytest

from exposcore.sources import dumps


def test_texts_and_shapes_arrive_unchanged(spark, tmp_path):
    folder = tmp_path / "Neighbourhoods.csv"
    folder.write_text('NAME,id,Ratio,HasChilds,LiveCount,OSMId,IsRelation,IsBig\n"  a, ""b""\nc ",1,0.1234567890123,1,0,11,0,\n"",2,,,,,,1\n,3,,0,,,,0\n', newline="")
    rows = {r["id"]: r for r in dumps.read_dump(spark, str(tmp_path), "neighbourhoods").collect()}
    assert [rows[i]["name"] for i in (1, 2, 3)] == ['  a, "b"\nc ', "", None]
    assert rows[1]["ratio"] == 0.1234567890123 and rows[1]["has_children"] is True and rows[1]["is_big"] is None and rows[2]["is_big"] is True
    tags = "building,boundary,leisure,area,place,tourism,landuse,natural"
    (tmp_path / "planet_osm_polygon.csv").write_text(f'osm_id,part,way,way_area,name,{tags}\n1,0,"POLYGON((0 0,1e1 0,5 5.25),(1 1, 2 1,2 2,1 1))",3,,{"," * 7}\n2,0,POLYGON EMPTY,0,,{"," * 7}\n')
    rings = {r["osm_id"]: [[tuple(p) for p in ring] for ring in r["rings"]] for r in dumps.read_dump(spark, str(tmp_path), "osm_polygons").collect()}
    assert rings == {1: [[(0, 0), (10, 0), (5, 5.25)], [(1, 1), (2, 1), (2, 2), (1, 1)]], 2: []}


def test_missing_column_and_wrong_value_stop_the_run(spark, tmp_path):
    (tmp_path / "Reports.csv").write_text("Id,Longitude,Latitude,UserId,Timestamp\n1,,,2,2024-01-01 00:00:00.000001\n")
    with pytest.raises(ValueError, match="Reports has no column NeighbourhoodId"):
        dumps.read_dump(spark, str(tmp_path), "reports")
    (tmp_path / "ChildParents.csv").write_text("Id,ParentsId,ChildsId\n1,2,three\n")
    with pytest.raises(Exception, match="three"):
        dumps.read_dump(spark, str(tmp_path), "area_links").collect()
