"""Areas of reports, found by their position on the map."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exposcore.operators import spatial
from exposcore.operators.landuse import registry_osm_id
from exposcore.operators.spatial import GEOMETRY
from exposcore.sources import tables

AREA = "neighbourhood_id"
#: ``place`` tags of divisions small enough to be somebody's area.
SMALL_PLACES = ["neighbourhood", "county", "municipality"]


def recover_report_areas(
    spark: SparkSession, src_dir: str, to_map: Callable[[Column, Column], tuple[Column, Column]], out_dir: str | None = None
) -> DataFrame:
    """Give reports that name no registered area the one they were sent from.

    ``to_map`` turns longitude and latitude into map coordinates. A report that
    names a registered area keeps it. Any other gets the small division that
    strictly contains its position, the least surface first, and that
    division's smallest registered id, if it has one. The repaired reports,
    one per id and with all their columns, are written as a snapshot under
    ``out_dir``. Returns ``id``, ``neighbourhood_id``, the area's map id and the
    ``source`` of the answer: phone, position or null."""
    folder = out_dir or tables.job_dir(spark, "recovered")
    reports = tables.read_reports(spark, src_dir).dropDuplicates(["id"])
    registry = tables.read_neighbourhoods(spark, src_dir).select(F.col("id").alias(AREA), registry_osm_id().alias("osm_id"))
    named = tables.materialize(reports.join(registry.withColumn("named", F.lit(True)), AREA, "left"))

    places = tables.read_osm_polygons(spark, src_dir).filter(F.col("place").isin(SMALL_PLACES))
    places = tables.materialize(spatial.prepare_polygons(places).select("osm_id", "part", "way_area", *GEOMETRY))
    x, y = (c.cast("double") for c in to_map(F.col("longitude"), F.col("latitude")))
    lost = named.filter("named is null and longitude is not null and latitude is not null").select("id", x.alias("x"), y.alias("y"))
    lost = lost.select("*", *[F.col(c[0]).alias(c) for c in ("xmin", "xmax", "ymin", "ymax")])
    around = spatial.points_within(lost, places).groupBy(F.col("i_id").alias("id")).agg(F.min(F.struct("c_way_area", "c_osm_id")).alias("least"))
    ids = registry.dropna().groupBy("osm_id").agg(F.min(AREA).alias("registered"))
    placed = around.select("id", F.col("least.c_osm_id").alias("osm_id")).join(ids, "osm_id", "left").withColumnRenamed("osm_id", "found")

    rows = named.join(placed, "id", "left")
    columns = [c for c in reports.columns if c != AREA]
    rows = rows.select(
        *columns,
        F.when(F.col("named"), F.col(AREA)).otherwise(F.col("registered")).alias(AREA),
        F.when(F.col("named"), F.col("osm_id")).otherwise(F.col("found")).alias("osm_id"),
        F.when(F.col("named"), "phone").when(F.col("found").isNotNull(), "position").alias("source"),
    )
    path = tables.write_snapshot(rows.select(*reports.columns, "osm_id", "source"), f"{folder}/reports")
    return spark.read.parquet(path).select("id", AREA, "osm_id", "source")
