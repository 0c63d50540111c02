"""Comparing ratios and scores under several settings.

The weights, tag values and stay length behind the scores are choices. This
job computes the outcome of several such choices at once: map features are
matched with areas, and stays found, only once, for whatever any of the
settings needs, and every row then knows the settings it counts in.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exposcore.functions import scoring, tags
from exposcore.operators import landuse as lu
from exposcore.operators import spatial
from exposcore.operators import stays as st
from exposcore.operators.landuse import AREA_KEY
from exposcore.operators.spatial import GEOMETRY
from exposcore.sources import tables


@dataclass(frozen=True)
class Setting:
    """One choice of weights per kind of surface, tag values and fewest reports of a stay."""

    name: str
    outdoor: float = lu.OUTDOOR_WEIGHT
    commercial: float = lu.COMMERCIAL_WEIGHT
    house: float = lu.HOUSE_WEIGHT
    residential: list[str] = field(default_factory=lambda: tags.RESIDENTIAL_BUILDINGS)
    outdoor_tags: dict[str, list[str]] = field(default_factory=lambda: tags.outdoor_lists(True))
    min_reports: int = scoring.MIN_STAY_REPORTS

    def with_outdoor(self, key: str, *values: str) -> Setting:
        return replace(self, outdoor_tags=self.outdoor_tags | {key: [*self.outdoor_tags[key], *values]})


BASE = Setting("base")
#: The present choice, and what changes if one thing about it does.
SETTINGS = [
    BASE,
    replace(BASE, name="indoor", outdoor=0.3, commercial=0.6, house=0.4),
    replace(BASE, name="flats", residential=[*tags.RESIDENTIAL_BUILDINGS, "apartments", "residential"]),
    replace(BASE, name="green").with_outdoor("landuse", "cemetery"),
    replace(BASE, name="long", min_reports=5),
]


def _where(settings: list[Setting], holds) -> Column:
    """Names of the settings for which a condition holds, as an array."""
    return F.array_compact(F.array(*[F.when(holds(s), F.lit(s.name)) for s in settings]))


def indoor_surfaces(prepared: DataFrame, points: DataFrame, areas: DataFrame, settings: list[Setting]) -> DataFrame:
    """House and commercial surface per setting and area."""
    counts = lu.poi_counts(prepared, points).select("osm_id", "part", "pois")
    # As many rows as buildings on both sides: neither is one to broadcast.
    rows = lu.buildings_in_areas(prepared, areas).hint("merge").join(counts, ["osm_id", "part"], "left")
    rows = rows.withColumn("homes", F.when(F.coalesce("pois", F.lit(0)) == 0, F.array(*[F.lit(s.name) for s in settings])).otherwise(
        _where(settings, lambda s: F.coalesce(F.col("building").isin(s.residential), F.lit(False)))
    ))
    rows = rows.select(AREA_KEY, "osm_id", "way_area", "homes", F.explode(F.array(*[F.lit(s.name) for s in settings])).alias("setting"))
    house = F.array_contains("homes", F.col("setting"))
    # One part that is a house keeps the other parts of a building from being commercial.
    buildings = rows.groupBy("setting", AREA_KEY, "osm_id").agg(F.sum(F.when(house, F.col("way_area"))).alias("h"), F.sum(F.when(~house, F.col("way_area"))).alias("c"))
    return buildings.groupBy("setting", AREA_KEY).agg(F.floor(F.sum("h")).alias("house_area"), F.floor(F.sum(F.when(F.col("h").isNull(), F.col("c")))).alias("commercial_area"))


def outdoor_surfaces(prepared: DataFrame, areas: DataFrame, settings: list[Setting]) -> DataFrame:
    """Surface of the outermost outdoor features per setting and area, all their parts summed."""
    found = prepared.withColumn("settings", _where(settings, lambda s: tags.matches_outdoor(s.outdoor_tags))).filter(F.size("settings") > 0)
    differ = (F.col("i_osm_id") != F.col("c_osm_id")) & (F.col("i_way_area") != F.col("c_way_area"))
    columns = ["osm_id", "part", "way_area", "settings", *GEOMETRY]
    inside = spatial.polygons_within(found.select(*columns), areas).filter(differ)
    inside = inside.select(F.col("c_osm_id").alias(AREA_KEY), F.col("i_osm_id").alias("osm_id"), F.col("i_part").alias("part")).distinct()
    inside = tables.materialize(spatial.attach(inside, found, columns[2:]))
    nested = spatial.polygons_within(inside, inside, same=[AREA_KEY]).filter(differ)
    nested = nested.select(AREA_KEY, F.col("i_osm_id").alias("osm_id"), F.explode(F.array_intersect("i_settings", "c_settings")).alias("setting")).distinct()
    rows = inside.select(AREA_KEY, "osm_id", "way_area", F.explode("settings").alias("setting")).hint("merge").join(nested, ["setting", AREA_KEY, "osm_id"], "left_anti")
    return rows.groupBy("setting", AREA_KEY).agg(F.floor(F.sum("way_area")).alias("outdoor_area"))


def stay_points(reports: DataFrame, settings: list[Setting]) -> DataFrame:
    """Sum of all stays' weights per setting and area."""
    stays = st.stays(reports, min_reports=min(s.min_reports for s in settings))
    lengths = stays.groupBy("neighbourhood_id", "reports").agg(F.count(F.lit(1)).alias("stays"))
    rows = lengths.select("*", F.explode(_where(settings, lambda s: F.col("reports") >= s.min_reports)).alias("setting"))
    least = reduce(lambda rest, s: F.when(F.col("setting") == s.name, F.lit(s.min_reports)).otherwise(rest), settings, F.lit(None).cast("int"))
    weight = scoring.weight_hundredths(F.col("reports") - least, base=0)
    return rows.groupBy("setting", "neighbourhood_id").agg(F.sum(F.col("stays") * weight).alias("points_h"))


def compare_scoring_settings(spark: SparkSession, src_dir: str, settings: list[Setting] = SETTINGS) -> DataFrame:
    """Ratio, stay points and score of every small area under every setting.

    ``points`` sums the weights of all stays of all history, 0 without any;
    ``score`` is points times ratio, neither rounded nor capped. Areas without
    surface have a null ratio and score."""
    registry = tables.read_neighbourhoods(spark, src_dir).filter("is_big = false and osm_id is not null")
    small = registry.select(F.col("id").alias("neighbourhood_id"), lu.registry_osm_id().alias(AREA_KEY))
    prepared = tables.materialize(spatial.prepare_polygons(tables.read_osm_polygons(spark, src_dir)))
    areas = tables.materialize(lu.area_geometries(prepared, small.filter(F.col(AREA_KEY).isNotNull())))
    # A few rows per area each. Written one after the other, so that the driver
    # never holds the plans of all these joins at once.
    indoor = tables.materialize(indoor_surfaces(prepared, tables.read_osm_points(spark, src_dir), areas, settings))
    outdoor = tables.materialize(outdoor_surfaces(prepared, areas, settings))
    points = tables.materialize(stay_points(tables.read_reports(spark, src_dir), settings))

    weights = F.array(*[F.struct(F.lit(s.name).alias("setting"), F.lit(float(s.outdoor)).alias("w_o"), F.lit(float(s.commercial)).alias("w_c"), F.lit(float(s.house)).alias("w_h")) for s in settings])
    rows = small.select("*", F.inline(weights)).join(indoor, ["setting", AREA_KEY], "left").join(outdoor, ["setting", AREA_KEY], "left").join(points, ["setting", "neighbourhood_id"], "left")
    surface = [F.coalesce(c, F.lit(0)).cast("long") for c in ("outdoor_area", "commercial_area", "house_area")]
    rows = rows.select("setting", "neighbourhood_id", lu.person_area_ratio(*surface, weights=(F.col("w_o"), F.col("w_c"), F.col("w_h"))).alias("ratio"), scoring.hundredths_to_double(F.coalesce("points_h", F.lit(0))).alias("points"))
    return rows.withColumn("score", F.col("points") * F.col("ratio"))
