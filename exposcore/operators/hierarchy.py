"""Which administrative divisions lie inside which.

A division D is a child of area P when some polygon row of D is within
some row of P, their map ids differ and those two rows' stored surfaces
differ (so a division with the same surface as its container, such as a
postal code covering a whole country, is not its child). Starting from
the registered areas (seeds), every division reachable by child steps is
discovered. Edges run from every discovered area to every division inside
it, not only to the direct ones.

Containment pairs among divisions come from one grid join. Reachability
is then a breadth-first walk over that small edge table, one join per
level of nesting, with each level's result checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exposcore.functions import tags
from exposcore.operators import spatial
from exposcore.operators.landuse import registry_osm_id
from exposcore.operators.spatial import GEOMETRY
from exposcore.sources.tables import materialize


def seeds(registry: DataFrame) -> DataFrame:
    """Distinct map ids (``osm_id``) of registered areas."""
    return registry.select(registry_osm_id().alias("osm_id")).filter(F.col("osm_id").isNotNull()).distinct()


def divisions(prepared: DataFrame) -> DataFrame:
    return prepared.filter(tags.is_admin_division())


def child_edges(prepared: DataFrame, seed_ids: DataFrame) -> DataFrame:
    """(parent_osm_id, child_osm_id) for every child relation among seeds and divisions."""
    div = divisions(prepared).select("osm_id", "part", "way_area", *GEOMETRY)
    parent_ids = seed_ids.select("osm_id").unionByName(div.select("osm_id")).distinct()
    parents = prepared.join(parent_ids, "osm_id", "left_semi").select("osm_id", "part", "way_area", *GEOMETRY)
    pairs = spatial.polygons_within(div, parents).filter(
        (F.col("i_osm_id") != F.col("c_osm_id")) & (F.col("i_way_area") != F.col("c_way_area"))
    )
    return pairs.select(F.col("c_osm_id").alias("parent_osm_id"), F.col("i_osm_id").alias("child_osm_id")).distinct()


def discover(seed_ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Seeds plus every map id reachable from them along ``edges``."""
    known = materialize(seed_ids.select("osm_id").distinct())
    frontier = known
    while True:
        step = materialize(
            edges.join(frontier.withColumnRenamed("osm_id", "parent_osm_id"), "parent_osm_id", "left_semi")
            .select(F.col("child_osm_id").alias("osm_id"))
            .distinct()
            .join(known, "osm_id", "left_anti")
        )
        if step.isEmpty():
            return known
        known = materialize(known.unionByName(step))
        frontier = step


def hierarchy(edges: DataFrame, discovered: DataFrame) -> DataFrame:
    """Edges whose parent is discovered."""
    return edges.join(discovered.withColumnRenamed("osm_id", "parent_osm_id"), "parent_osm_id", "left_semi")


def area_flags(prepared: DataFrame, discovered: DataFrame, edges: DataFrame) -> DataFrame:
    """(osm_id, has_children, is_big) per discovered map id. is_big is true
    when none of its division rows has a place tag, null when it has no
    division row."""
    parents = edges.select(F.col("parent_osm_id").alias("osm_id")).distinct().withColumn("_p", F.lit(True))
    big = (
        divisions(prepared)
        .groupBy("osm_id")
        .agg((F.count("place") == 0).alias("is_big"))
    )
    return (
        discovered.join(parents, "osm_id", "left")
        .join(big, "osm_id", "left")
        .select("osm_id", F.coalesce(F.col("_p"), F.lit(False)).alias("has_children"), "is_big")
    )


def direct_parents(edges: DataFrame) -> DataFrame:
    """Keep (P, D) only when no X has both (P, X) and (X, D)."""
    a = edges.select(F.col("parent_osm_id"), F.col("child_osm_id").alias("mid"))
    b = edges.select(F.col("parent_osm_id").alias("mid"), F.col("child_osm_id"))
    via = a.join(b, "mid").select("parent_osm_id", "child_osm_id").distinct()
    return edges.join(via, ["parent_osm_id", "child_osm_id"], "left_anti")


def depths(discovered: DataFrame, direct: DataFrame, edges: DataFrame) -> DataFrame:
    """(osm_id, depth, ancestors): depth is the longest chain of direct
    parents from a root (0 for a root); ancestors counts all parents. Areas
    that contain each other in a circle have no depth and are an error."""
    d = materialize(discovered.select("osm_id").withColumn("depth", F.lit(0)))
    for _ in range(d.count() + 1):
        up = (
            direct.join(d.withColumnRenamed("osm_id", "parent_osm_id"), "parent_osm_id")
            .groupBy(F.col("child_osm_id").alias("osm_id"))
            .agg((F.max("depth") + 1).alias("cand"))
        )
        nxt = materialize(
            d.join(up, "osm_id", "left")
            .select("osm_id", F.greatest(F.col("depth"), F.coalesce(F.col("cand"), F.lit(0))).cast("int").alias("depth"))
        )
        changed = nxt.join(d, ["osm_id", "depth"], "left_anti")
        d = nxt
        if changed.isEmpty():
            break
    else:
        raise ValueError("areas contain each other in a circle")
    anc = edges.groupBy(F.col("child_osm_id").alias("osm_id")).agg(F.count_distinct("parent_osm_id").alias("ancestors"))
    return d.join(anc, "osm_id", "left").select(
        "osm_id", "depth", F.coalesce(F.col("ancestors"), F.lit(0)).cast("long").alias("ancestors")
    )


def lowest_part_names(prepared_or_raw: DataFrame) -> DataFrame:
    """(osm_id, name) taken from each map id's lowest-numbered part."""
    return prepared_or_raw.groupBy("osm_id").agg(F.min_by("name", "part").alias("name"))


def consecutive_ids(df: DataFrame, order_col: str, start: int, name: str = "id") -> DataFrame:
    """Number the rows start, start + 1, ... in ``order_col`` order without
    moving them into one task: rows are range-partitioned, numbered inside
    each partition, and shifted by the row counts of earlier partitions (a
    table with one row per partition)."""
    # Written once: sampled ranges may differ when they are computed again.
    s = materialize(df.repartitionByRange(F.col(order_col)).withColumn("_p", F.spark_partition_id()))
    s = s.withColumn("_r", F.row_number().over(Window.partitionBy("_p").orderBy(order_col)))
    sizes = s.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return s.join(F.broadcast(offsets.select("_p", "_off")), "_p").withColumn(
        name, (F.lit(start) + F.col("_off") + F.col("_r")).cast("long")
    ).drop("_p", "_r", "_off")
