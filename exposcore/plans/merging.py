"""Merging areas that were registered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposcore.operators import stays as st
from exposcore.operators.landuse import registry_osm_id
from exposcore.sources import tables

AREA = "neighbourhood_id"


def staying_ids(registry: DataFrame) -> DataFrame:
    """``old`` and ``staying`` for every registry row whose map id a smaller id also holds."""
    known = registry.select("id", registry_osm_id().alias("osm")).filter("osm is not null")
    first = known.groupBy("osm").agg(F.min("id").alias("staying"))
    return known.join(first, "osm").filter("id != staying").select(F.col("id").alias("old"), "staying")


def renamed(df: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """``df`` with merged ids in ``column`` replaced by the staying ones; all others stay, nulls too."""
    moved = df.join(ids, F.col(column) == F.col("old"), "left")
    return moved.select(*[F.coalesce("staying", column).alias(c) if c == column else F.col(c) for c in df.columns])


def merge_duplicate_areas(spark: SparkSession, src_dir: str, out_dir: str | None = None) -> DataFrame:
    """Give every map area one registry row and move all that names it there.

    Rows with one map id are one area, and its smallest id stays. Registry,
    reports, links and accounts are written with the staying ids as snapshots
    under ``out_dir`` that become current together. Links from an area to
    itself go, and equal links are kept once. Returns for each staying area
    the ids merged into it and its reports, stays, links as parent, and accounts
    last seen there. Stays are found after the move, so reports in a row under
    two ids of one area are one stay. Run on its own output, it merges nothing."""
    release = tables.Release(spark, out_dir or tables.job_dir(spark, "merged-areas"))
    registry = tables.read_neighbourhoods(spark, src_dir)
    ids = tables.materialize(staying_ids(registry))
    areas = release.write(registry.join(ids, F.col("id") == F.col("old"), "left_anti").select(*registry.columns), "neighbourhoods")
    reports = release.write(renamed(tables.read_reports(spark, src_dir), AREA, ids), "reports")
    accounts = release.write(renamed(tables.read_app_users(spark, src_dir), "last_location_id", ids), "app_users")
    links = renamed(renamed(tables.read_area_links(spark, src_dir), "parent_id", ids), "child_id", ids).filter("parent_id != child_id")
    links = release.write(links.groupBy("parent_id", "child_id").agg(F.min("id").alias("id")).select("id", "parent_id", "child_id"), "area_links")

    count = lambda df, column, what: df.groupBy(F.col(column).alias("id")).agg(what)
    counts = {
        "reports": count(reports, AREA, F.count_distinct("id").alias("reports")),
        "stays": count(st.stays(reports), AREA, F.count(F.lit(1)).alias("stays")),
        "children": count(links, "parent_id", F.count(F.lit(1)).alias("children")),
        "accounts": count(accounts, "last_location_id", F.count(F.lit(1)).alias("accounts")),
    }
    merged = ids.groupBy(F.col("staying").alias("id")).agg(F.array_sort(F.collect_list("old")).alias("merged_ids"))
    found = areas.select("id").join(merged, "id", "left").withColumn("merged_ids", F.coalesce("merged_ids", F.array().cast("array<bigint>")))
    for name, rows in counts.items():
        found = found.join(rows, "id", "left").withColumn(name, F.coalesce(name, F.lit(0)))
    found = release.write(found.select("id", "merged_ids", *counts), "merged_areas")
    release.commit()
    return found
