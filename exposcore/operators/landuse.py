"""Land use of small areas and the person-area ratio.

All spatial work is keyed by the area's map id (``area_osm_id``) and done
once per map id; results are mapped to registry ids last, so duplicate
registrations of one map area cost nothing extra.

A feature lies in an area when it is within any polygon row of the area.
Buildings are houses when their tag is residential or no point of interest
lies inside them; the other buildings are commercial unless another part
of the same building is a house. Outdoor features are the polygons
matching the outdoor tag rules; a feature inside another outdoor feature
of the same area (a playground in a park) does not count on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exposcore.functions import tags
from exposcore.operators import spatial
from exposcore.operators.spatial import GEOMETRY
from exposcore.sources.tables import materialize

# Weights of the person-area ratio, per square metre of each kind of surface.
OUTDOOR_WEIGHT = 0.5
COMMERCIAL_WEIGHT = 0.25
HOUSE_WEIGHT = 0.3

AREA_KEY = "area_osm_id"


def registry_osm_id(col: str = "osm_id") -> Column:
    """A registry ``osm_id`` text read as an integer (null when unreadable)."""
    return F.expr(f"try_cast(trim({col}) AS BIGINT)")


def small_areas(registry: DataFrame) -> DataFrame:
    """(neighbourhood_id, area_osm_id) of registry rows with is_big false
    (null excluded) and a map id."""
    return registry.filter((F.col("is_big") == F.lit(False)) & registry_osm_id().isNotNull()).select(
        F.col("id").alias("neighbourhood_id"), registry_osm_id().alias(AREA_KEY)
    )


def area_geometries(prepared: DataFrame, area_ids: DataFrame) -> DataFrame:
    """Polygon rows of the given map ids (``area_osm_id`` column)."""
    ids = area_ids.select(F.col(AREA_KEY).alias("osm_id")).distinct()
    return prepared.join(ids, "osm_id", "left_semi").select("osm_id", "part", "way_area", *GEOMETRY)


def buildings_in_areas(prepared: DataFrame, areas_geo: DataFrame) -> DataFrame:
    """(area_osm_id, osm_id, part, building, way_area) of building rows within an area."""
    b = prepared.filter(tags.is_building()).select("osm_id", "part", "building", "way_area", *GEOMETRY)
    pairs = spatial.polygons_within(b, areas_geo)
    return pairs.select(
        F.col("c_osm_id").alias(AREA_KEY),
        F.col("i_osm_id").alias("osm_id"),
        F.col("i_part").alias("part"),
        F.col("i_building").alias("building"),
        F.col("i_way_area").alias("way_area"),
    ).dropDuplicates([AREA_KEY, "osm_id", "part"])


def poi_counts(prepared: DataFrame, points: DataFrame) -> DataFrame:
    """(osm_id, part, building, pois) for every valid building row: the
    number of distinct points of interest strictly inside it."""
    buildings = prepared.filter(tags.is_building()).select("osm_id", "part", "building", *GEOMETRY)
    pois = spatial.prepare_points(points).filter(tags.is_poi()).select("osm_id", "x", "y", "xmin", "ymin", "xmax", "ymax")
    pairs = spatial.points_within(pois, buildings.select("osm_id", "part", *GEOMETRY))
    counts = pairs.groupBy(F.col("c_osm_id").alias("osm_id"), F.col("c_part").alias("part")).agg(
        F.count_distinct("i_osm_id").alias("pois")
    )
    return (
        buildings.select("osm_id", "part", "building")
        .hint("merge").join(counts, ["osm_id", "part"], "left")
        .withColumn("pois", F.coalesce(F.col("pois"), F.lit(0)).cast("long"))
    )


def classify_buildings(in_areas: DataFrame, counts: DataFrame) -> DataFrame:
    """(area_osm_id, osm_id, part, way_area, class) with class house or commercial."""
    x = in_areas.hint("merge").join(counts.select("osm_id", "part", "pois"), ["osm_id", "part"], "left")
    house = tags.is_residential() | (F.coalesce(F.col("pois"), F.lit(0)) == 0)
    x = x.withColumn("_house", house)
    # Parts of one building in one area: a handful of rows per group.
    x = x.withColumn("_any_house", F.max("_house").over(Window.partitionBy(AREA_KEY, "osm_id")))
    cls = F.when(F.col("_house"), F.lit("house")).when(~F.col("_any_house"), F.lit("commercial"))
    return x.withColumn("class", cls).filter(F.col("class").isNotNull()).select(
        AREA_KEY, "osm_id", "part", "way_area", "class"
    )


def classified_buildings(prepared: DataFrame, areas_geo: DataFrame, points: DataFrame) -> DataFrame:
    """Classes of the buildings in the areas; points are counted in these buildings only."""
    inside = materialize(buildings_in_areas(prepared, areas_geo))
    # As many rows as buildings, though the file is small: not one to broadcast.
    counted = prepared.hint("merge").join(inside.select("osm_id", "part").distinct(), ["osm_id", "part"], "left_semi")
    return classify_buildings(inside, poi_counts(counted, points))


def indoor_totals(classified: DataFrame) -> DataFrame:
    """Per area: houses h, commercials c and their surface sums H and C."""
    is_house = F.col("class") == "house"
    return classified.groupBy(AREA_KEY).agg(
        F.count(F.when(is_house, True)).alias("houses"),
        F.count(F.when(~is_house, True)).alias("commercials"),
        F.sum(F.when(is_house, F.col("way_area"))).alias("H"),
        F.sum(F.when(~is_house, F.col("way_area"))).alias("C"),
    )


def indoor_areas(totals: DataFrame, scaled: bool = True) -> DataFrame:
    """House and commercial surface per area.

    ``scaled`` reproduces the scoring system's cross product of houses and
    commercial buildings without building it: the house sum is multiplied
    by the number of commercial buildings and vice versa, and both are 0
    when either set is empty. Otherwise the plain sums are used.
    """
    h, c = F.col("houses"), F.col("commercials")
    H, C = F.coalesce(F.col("H"), F.lit(0.0)), F.coalesce(F.col("C"), F.lit(0.0))
    if scaled:
        both = (h > 0) & (c > 0)
        house_area = F.when(both, F.floor(H * c)).otherwise(F.lit(0))
        commercial_area = F.when(both, F.floor(C * h)).otherwise(F.lit(0))
    else:
        house_area, commercial_area = F.floor(H), F.floor(C)
    return totals.select(
        AREA_KEY, "houses", "commercials",
        house_area.cast("long").alias("house_area"), commercial_area.cast("long").alias("commercial_area"),
    )


def outdoor_in_areas(prepared: DataFrame, areas_geo: DataFrame, documented: bool = False) -> DataFrame:
    """Outdoor candidate rows belonging to each area: within an area row whose
    map id and stored surface both differ from the candidate's."""
    cand = prepared.filter(tags.is_outdoor(documented)).select("osm_id", "part", "way_area", *GEOMETRY)
    pairs = spatial.polygons_within(cand, areas_geo).filter(
        (F.col("i_osm_id") != F.col("c_osm_id")) & (F.col("i_way_area") != F.col("c_way_area"))
    )
    found = pairs.select(F.col("c_osm_id").alias(AREA_KEY), F.col("i_osm_id").alias("osm_id"), F.col("i_part").alias("part")).distinct()
    return spatial.attach(found, cand, ["way_area", *GEOMETRY])


def nested_outdoor_pairs(belonging: DataFrame) -> DataFrame:
    """(area_osm_id, parent_osm_id, child_osm_id): the child has a row within a
    row of the parent, with different map ids and stored surfaces. A candidate
    row containing nothing gives one row with a null child (so a map id whose
    parts differ can have both kinds of rows)."""
    pairs = spatial.polygons_within(belonging, belonging, same=[AREA_KEY]).filter(
        (F.col("i_osm_id") != F.col("c_osm_id")) & (F.col("i_way_area") != F.col("c_way_area"))
    )
    edges = pairs.select(AREA_KEY, F.col("c_osm_id").alias("parent_osm_id"), F.col("i_osm_id").alias("child_osm_id")).distinct()
    containing = pairs.select(AREA_KEY, F.col("c_osm_id").alias("osm_id"), F.col("c_part").alias("part")).distinct()
    lonely = (
        belonging.select(AREA_KEY, "osm_id", "part")
        .hint("merge").join(containing, [AREA_KEY, "osm_id", "part"], "left_anti")
        .select(AREA_KEY, F.col("osm_id").alias("parent_osm_id"))
        .distinct()
    )
    return edges.unionByName(lonely.withColumn("child_osm_id", F.lit(None).cast("long")))


def outermost_outdoors(belonging: DataFrame, pairs: DataFrame, sum_parts: bool = False) -> DataFrame:
    """(area_osm_id, osm_id, way_area) of candidates that are nobody's child.
    Surface is the largest row's, or with ``sum_parts`` the sum of its rows."""
    children = pairs.filter(F.col("child_osm_id").isNotNull()).select(AREA_KEY, F.col("child_osm_id").alias("osm_id")).distinct()
    # Children grow with the map, not with the areas: none of these joins broadcasts them.
    keep = belonging.select(AREA_KEY, "osm_id", "way_area").hint("merge").join(children, [AREA_KEY, "osm_id"], "left_anti")
    agg = F.sum("way_area") if sum_parts else F.max("way_area")
    return keep.groupBy(AREA_KEY, "osm_id").agg(agg.alias("way_area"))


def outdoor_totals(outermost: DataFrame) -> DataFrame:
    return outermost.groupBy(AREA_KEY).agg(
        F.count(F.lit(1)).alias("features"), F.floor(F.sum("way_area")).cast("long").alias("outdoor_area")
    )


def person_area_ratio(
    outdoor: Column,
    commercial: Column,
    house: Column,
    weights: tuple[float | Column, float | Column, float | Column] = (OUTDOOR_WEIGHT, COMMERCIAL_WEIGHT, HOUSE_WEIGHT),
) -> Column:
    """Mean of the ``weights`` of outdoor, commercial and house surface, by surface:
    (0.5 outdoor + 0.25 commercial + 0.3 house) / (outdoor + commercial + house)
    unless others are given; null when the total is 0."""
    w = [x if isinstance(x, Column) else F.lit(x) for x in weights]
    num = w[0] * outdoor.cast("double") + w[1] * commercial.cast("double") + w[2] * house.cast("double")
    total = (outdoor + commercial + house).cast("double")
    return F.when(total != 0, num / total)


def area_ratios(
    area_ids: DataFrame, prepared: DataFrame, points: DataFrame, documented: bool = False
) -> DataFrame:
    """Per area map id: outdoor_area, house_area, commercial_area and ratio.

    ``area_ids`` has an ``area_osm_id`` column. Areas without geometry or
    features get zero surfaces and a null ratio.
    """
    ids = area_ids.select(AREA_KEY).distinct()
    geo = materialize(area_geometries(prepared, ids))
    classified = classified_buildings(prepared, geo, points)
    # One row per area each. Written one after the other, so that the driver
    # never holds the plans of all these joins at once.
    indoor = materialize(indoor_areas(indoor_totals(classified), scaled=not documented))
    belonging = materialize(outdoor_in_areas(prepared, geo, documented))
    outdoor = materialize(outdoor_totals(outermost_outdoors(belonging, nested_outdoor_pairs(belonging), sum_parts=documented)))
    j = ids.join(outdoor, AREA_KEY, "left").join(indoor, AREA_KEY, "left")
    o = F.coalesce(F.col("outdoor_area"), F.lit(0)).cast("long")
    h = F.coalesce(F.col("house_area"), F.lit(0)).cast("long")
    c = F.coalesce(F.col("commercial_area"), F.lit(0)).cast("long")
    return j.select(
        AREA_KEY, o.alias("outdoor_area"), h.alias("house_area"), c.alias("commercial_area"),
        person_area_ratio(o, c, h).alias("ratio"),
    )


def partial_overlap_outdoors(prepared: DataFrame, areas_geo: DataFrame) -> DataFrame:
    """Outdoor surface per area counting partial overlaps by their shared surface.

    Unlike the outermost-feature sum, a feature straddling the area's border
    adds the part of it inside the area, and two surviving features that
    partly overlap each other have the overlap counted once (pairwise;
    overlaps of three or more features are not corrected further). Features
    nested inside another outdoor feature are dropped as before.

    Columns: area_osm_id, features, partial_features, inside_area,
    shared_area, outdoor_area (floor of inside_area - shared_area).
    """
    from exposcore.functions import geometry as geo

    oedges = F.expr(geo.oriented_edges_sql())
    shape = ["osm_id", "part", "way_area", *GEOMETRY, "oedges"]
    p = prepared.withColumn("oedges", oedges)
    area_rows = p.join(areas_geo.select("osm_id").distinct(), "osm_id", "left_semi").select(*shape)
    cand = p.filter(tags.is_outdoor(False)).select(*shape)
    differ = (F.col("i_osm_id") != F.col("c_osm_id")) & (F.col("i_way_area") != F.col("c_way_area"))
    touching = spatial.polygons_overlapping(cand, area_rows).filter(differ).select(
        F.col("c_osm_id").alias(AREA_KEY), F.col("i_osm_id").alias("osm_id"), F.col("i_part").alias("part"),
        F.expr(geo.overlap_area_sql("i", "c")).alias("inside"),
    )
    belonging = materialize(
        spatial.attach(
            spatial.polygons_within(cand, area_rows).filter(differ).select(
                F.col("c_osm_id").alias(AREA_KEY), F.col("i_osm_id").alias("osm_id"), F.col("i_part").alias("part")
            ).distinct(),
            cand, ["way_area", *GEOMETRY, "oedges"],
        )
    )
    within = belonging.select(AREA_KEY, "osm_id").distinct().withColumn("_within", F.lit(True))
    nested = nested_outdoor_pairs(belonging.drop("oedges"))
    children = nested.filter(F.col("child_osm_id").isNotNull()).select(AREA_KEY, F.col("child_osm_id").alias("osm_id")).distinct()
    per_feature = (
        touching.groupBy(AREA_KEY, "osm_id").agg(F.sum("inside").alias("inside"))
        .hint("merge").join(children, [AREA_KEY, "osm_id"], "left_anti")
        .hint("merge").join(within, [AREA_KEY, "osm_id"], "left")
    )
    survivors = belonging.hint("merge").join(children, [AREA_KEY, "osm_id"], "left_anti")
    shared = (
        spatial.polygons_overlapping(survivors, survivors, same=[AREA_KEY])
        .filter(F.col("i_osm_id") < F.col("c_osm_id"))
        .select(AREA_KEY, F.expr(geo.overlap_area_sql("i", "c")).alias("shared"))
        .groupBy(AREA_KEY).agg(F.sum("shared").alias("shared_area"))
    )
    totals = per_feature.groupBy(AREA_KEY).agg(
        F.count(F.lit(1)).alias("features"),
        F.count(F.when(F.col("_within").isNull(), True)).alias("partial_features"),
        F.sum("inside").alias("inside_area"),
    )
    out = totals.join(shared, AREA_KEY, "left").withColumn("shared_area", F.coalesce(F.col("shared_area"), F.lit(0.0)))
    return out.withColumn("outdoor_area", F.floor(F.col("inside_area") - F.col("shared_area")).cast("long"))
