"""Jobs over map data: containment, building classes, land use and ratios,
and the area hierarchy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exposcore.functions import tags
from exposcore.operators import hierarchy as hi
from exposcore.operators import landuse as lu
from exposcore.operators import spatial
from exposcore.operators.landuse import AREA_KEY
from exposcore.operators.spatial import GEOMETRY
from exposcore.sources import tables


def _prepared(spark: SparkSession, src_dir: str, only: Column | None = None) -> DataFrame:
    polygons = tables.read_osm_polygons(spark, src_dir)
    return tables.materialize(spatial.prepare_polygons(polygons if only is None else polygons.filter(only)))


def _small(spark: SparkSession, src_dir: str) -> DataFrame:
    return lu.small_areas(tables.read_neighbourhoods(spark, src_dir))


def _per_neighbourhood(small: DataFrame, per_area: DataFrame) -> DataFrame:
    """Map results keyed by area map id to every small registry row holding it."""
    return small.join(per_area, AREA_KEY, "inner").drop(AREA_KEY)


def polygons_within(spark: SparkSession, src_dir: str) -> DataFrame:
    """Every polygon row lying inside each place=neighbourhood polygon row."""
    prepared = _prepared(spark, src_dir).select("osm_id", "part", "place", *GEOMETRY)
    containers = prepared.filter(F.col("place") == "neighbourhood").drop("place")
    pairs = spatial.polygons_within(prepared.drop("place"), containers).filter(
        (F.col("i_osm_id") != F.col("c_osm_id")) | (F.col("i_part") != F.col("c_part"))
    )
    return pairs.select(
        F.col("c_osm_id").alias("area_osm_id"), F.col("c_part").alias("area_part"),
        F.col("i_osm_id").alias("osm_id"), F.col("i_part").alias("part"),
    )


def points_within(spark: SparkSession, src_dir: str) -> DataFrame:
    """Map points strictly inside building polygon rows."""
    buildings = _prepared(spark, src_dir, tags.is_building()).select("osm_id", "part", *GEOMETRY)
    points = spatial.prepare_points(tables.read_osm_points(spark, src_dir)).select(
        "osm_id", "x", "y", "xmin", "ymin", "xmax", "ymax"
    )
    pairs = spatial.points_within(points, buildings)
    return pairs.select(
        F.col("i_osm_id").alias("point_osm_id"), F.col("c_osm_id").alias("osm_id"), F.col("c_part").alias("part")
    )


def building_poi_counts(spark: SparkSession, src_dir: str) -> DataFrame:
    return lu.poi_counts(_prepared(spark, src_dir, tags.is_building()), tables.read_osm_points(spark, src_dir))


def _classified(spark: SparkSession, src_dir: str):
    prepared = _prepared(spark, src_dir)
    small = _small(spark, src_dir)
    geo = lu.area_geometries(prepared, small)
    return small, prepared, geo, lu.classified_buildings(prepared, geo, tables.read_osm_points(spark, src_dir))


def classify_buildings(spark: SparkSession, src_dir: str) -> DataFrame:
    small, _, _, classified = _classified(spark, src_dir)
    return _per_neighbourhood(small, classified).select("neighbourhood_id", "osm_id", "part", "way_area", "class")


def indoor_areas(spark: SparkSession, src_dir: str) -> DataFrame:
    """House and commercial surface per small area, cross-product scaled."""
    small, _, _, classified = _classified(spark, src_dir)
    indoor = lu.indoor_areas(lu.indoor_totals(classified), scaled=True)
    j = small.join(indoor, AREA_KEY, "left")
    zeros = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["houses", "commercials", "house_area", "commercial_area"]]
    return j.select("neighbourhood_id", *zeros)


def _outdoor(spark: SparkSession, src_dir: str, documented: bool = False):
    prepared = _prepared(spark, src_dir)
    small = _small(spark, src_dir)
    geo = lu.area_geometries(prepared, small)
    belonging = tables.materialize(lu.outdoor_in_areas(prepared, geo, documented))
    return small, belonging, lu.nested_outdoor_pairs(belonging)


def nested_outdoor_pairs(spark: SparkSession, src_dir: str) -> DataFrame:
    small, _, pairs = _outdoor(spark, src_dir)
    return _per_neighbourhood(small, pairs).select("neighbourhood_id", "parent_osm_id", "child_osm_id")


def outermost_outdoors(spark: SparkSession, src_dir: str) -> DataFrame:
    small, belonging, pairs = _outdoor(spark, src_dir)
    return _per_neighbourhood(small, lu.outermost_outdoors(belonging, pairs)).select("neighbourhood_id", "osm_id", "way_area")


def outdoor_area(spark: SparkSession, src_dir: str) -> DataFrame:
    small, belonging, pairs = _outdoor(spark, src_dir)
    totals = lu.outdoor_totals(lu.outermost_outdoors(belonging, pairs))
    j = small.join(totals, AREA_KEY, "left")
    return j.select(
        "neighbourhood_id",
        F.coalesce(F.col("features"), F.lit(0)).cast("long").alias("features"),
        F.coalesce(F.col("outdoor_area"), F.lit(0)).cast("long").alias("outdoor_area"),
    )


def ratios_by_area(
    spark: SparkSession, src_dir: str, area_ids: DataFrame, documented: bool = False, prepared: DataFrame | None = None
) -> DataFrame:
    prepared = prepared if prepared is not None else _prepared(spark, src_dir)
    return lu.area_ratios(area_ids, prepared, tables.read_osm_points(spark, src_dir), documented)


def area_ratios(spark: SparkSession, src_dir: str, documented: bool = False) -> DataFrame:
    small = _small(spark, src_dir)
    r = ratios_by_area(spark, src_dir, small, documented)
    return _per_neighbourhood(small, r).select("neighbourhood_id", "outdoor_area", "house_area", "commercial_area", "ratio")


def area_ratios_documented(spark: SparkSession, src_dir: str) -> DataFrame:
    return area_ratios(spark, src_dir, documented=True)


def outdoor_candidates(spark: SparkSession, src_dir: str) -> DataFrame:
    """Every polygon row matching either outdoor rule set: ``reference`` is
    true when it matches the rules as applied, ``documented`` when it
    matches the corrected ones."""
    p = tables.read_osm_polygons(spark, src_dir).dropDuplicates(["osm_id", "part"])
    ref, doc = tags.is_outdoor(False), tags.is_outdoor(True)
    return p.select("osm_id", "part", ref.alias("reference"), doc.alias("documented")).filter(
        F.col("reference") | F.col("documented")
    )


def straddling_buildings(spark: SparkSession, src_dir: str) -> DataFrame:
    """Building rows overlapping an area's interior but within none of its rows."""
    prepared = _prepared(spark, src_dir)
    small = _small(spark, src_dir)
    geo = lu.area_geometries(prepared, small)
    b = prepared.filter(tags.is_building()).select("osm_id", "part", *GEOMETRY)
    overlapping = spatial.polygons_overlapping(b, geo).select(
        F.col("c_osm_id").alias(AREA_KEY), F.col("i_osm_id").alias("osm_id"), F.col("i_part").alias("part")
    ).distinct()
    inside = lu.buildings_in_areas(prepared, geo).select(AREA_KEY, "osm_id", "part")
    straddling = overlapping.join(inside, [AREA_KEY, "osm_id", "part"], "left_anti")
    return _per_neighbourhood(small, straddling).select("neighbourhood_id", "osm_id", "part")


class Hierarchy:
    """Discovered areas and their containment edges, computed once."""

    def __init__(self, spark: SparkSession, src_dir: str, registry: DataFrame | None = None):
        tables.shared_dir(spark)
        self.prepared = _prepared(spark, src_dir)
        registry = registry if registry is not None else tables.read_neighbourhoods(spark, src_dir)
        self.seeds = hi.seeds(registry)
        all_edges = tables.materialize(hi.child_edges(self.prepared, self.seeds))
        self.discovered = hi.discover(self.seeds, all_edges)
        self.edges = tables.materialize(hi.hierarchy(all_edges, self.discovered))

    def flags(self) -> DataFrame:
        return hi.area_flags(self.prepared, self.discovered, self.edges)


def area_hierarchy(spark: SparkSession, src_dir: str) -> DataFrame:
    return Hierarchy(spark, src_dir).edges


def area_has_children(spark: SparkSession, src_dir: str) -> DataFrame:
    return Hierarchy(spark, src_dir).flags()


def direct_parents(spark: SparkSession, src_dir: str) -> DataFrame:
    return hi.direct_parents(Hierarchy(spark, src_dir).edges)


def area_depths(spark: SparkSession, src_dir: str) -> DataFrame:
    h = Hierarchy(spark, src_dir)
    direct = tables.materialize(hi.direct_parents(h.edges))
    return hi.depths(h.discovered, direct, h.edges)


def partial_overlap_outdoor_area(spark: SparkSession, src_dir: str) -> DataFrame:
    """Outdoor surface per small area with partial overlaps counted by their
    shared surface (features straddling the border add their inside part;
    overlapping features share their overlap once)."""
    prepared = _prepared(spark, src_dir)
    small = _small(spark, src_dir)
    geo = lu.area_geometries(prepared, small)
    per_area = lu.partial_overlap_outdoors(prepared, geo)
    j = small.join(per_area, AREA_KEY, "left")
    types = {"features": "long", "partial_features": "long", "inside_area": "double", "shared_area": "double", "outdoor_area": "long"}
    return j.select("neighbourhood_id", *[F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c) for c, t in types.items()])
