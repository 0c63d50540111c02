"""Declared schemas of the input and output tables.

Tables are always read with these schemas, never inferred, so that a
changed export fails loudly instead of silently changing types.
"""

from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RINGS = T.ArrayType(T.ArrayType(POINT))

REPORTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("longitude", T.DecimalType(10, 7)),
        T.StructField("latitude", T.DecimalType(10, 7)),
        T.StructField("user_id", T.LongType()),
        T.StructField("neighbourhood_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
    ]
)

NEIGHBOURHOODS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("ratio", T.DoubleType()),
        T.StructField("has_children", T.BooleanType()),
        T.StructField("live_count", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("osm_id", T.StringType()),
        T.StructField("is_relation", T.BooleanType()),
        T.StructField("is_big", T.BooleanType()),
    ]
)

# Tag columns of map polygons, in table order.
POLYGON_TAGS = ["building", "boundary", "leisure", "area", "place", "tourism", "landuse", "natural"]

OSM_POLYGONS = T.StructType(
    [
        T.StructField("osm_id", T.LongType()),
        T.StructField("part", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("way_area", T.DoubleType()),
        T.StructField("rings", RINGS),
    ]
    + [T.StructField(t, T.StringType()) for t in POLYGON_TAGS]
)

# Tags that make a map point a point of interest.
POI_TAGS = ["amenity", "shop", "leisure", "office", "tourism", "sport", "religion", "historic"]

OSM_POINTS = T.StructType(
    [
        T.StructField("osm_id", T.LongType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
    ]
    + [T.StructField(t, T.StringType()) for t in POI_TAGS]
)

AREA_LINKS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("parent_id", T.LongType()),
        T.StructField("child_id", T.LongType()),
    ]
)

APP_USERS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("settings", T.StringType()),
        T.StructField("last_interaction", T.TimestampNTZType()),
        T.StructField("google_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("last_location_id", T.LongType()),
    ]
)

SCORE_LOG = T.StructType(
    [
        T.StructField("neighbourhood_id", T.LongType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("date", T.DateType()),
    ]
)

CONDITIONS = T.StructType(
    [
        T.StructField("neighbourhood_id", T.LongType()),
        T.StructField("hour_start", T.TimestampNTZType()),
        T.StructField("kind", T.StringType()),
        T.StructField("factor", T.DoubleType()),
    ]
)

# Names of tables and columns in the scoring system's and the map's databases, where they differ from ours.
DATABASE_TABLES = {
    "reports": "Reports",
    "neighbourhoods": "Neighbourhoods",
    "area_links": "ChildParents",
    "osm_polygons": "planet_osm_polygon",
    "osm_points": "planet_osm_point",
}
DATABASE_COLUMNS = {
    "reports": {"user_id": "UserId", "neighbourhood_id": "NeighbourhoodId", "ts": "Timestamp"},
    "neighbourhoods": {"has_children": "HasChilds", "live_count": "LiveCount", "osm_id": "OSMId", "is_relation": "IsRelation", "is_big": "IsBig"},
    "area_links": {"parent_id": "ParentsId", "child_id": "ChildsId"},
    "osm_polygons": {"rings": "way"},
    "osm_points": {"x": "way", "y": "way"},
}

TABLES = {
    "reports": REPORTS,
    "neighbourhoods": NEIGHBOURHOODS,
    "osm_polygons": OSM_POLYGONS,
    "osm_points": OSM_POINTS,
    "area_links": AREA_LINKS,
    "app_users": APP_USERS,
    "conditions": CONDITIONS,
}
