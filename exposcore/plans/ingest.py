"""Loading raw exports into clean tables.

Each loader reads with the declared schema, keeps one row per key where
exports overlap, sends rows that cannot be used to a quarantine table with
a reason, and writes both as new snapshots, so rerunning on the same input
yields the same tables and a stopped load leaves the previous ones.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exposcore.functions import geometry as geo
from exposcore.functions import tags
from exposcore.sources import schemas, tables

CLEAN_REPORTS = T.StructType(schemas.REPORTS.fields + [T.StructField("date", T.DateType())])


def split_reports(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows with their date, quarantined rows with a reason).

    A report without a user or a time cannot be placed in any sequence.
    Resent reports, null areas and null coordinates are data and stay."""
    reason = F.when(F.col("user_id").isNull(), F.lit("no user")).when(F.col("ts").isNull(), F.lit("no time"))
    tagged = reports.withColumn("reason", reason)
    clean = tagged.filter(F.col("reason").isNull()).drop("reason").withColumn("date", F.to_date("ts"))
    quarantine = tagged.filter(F.col("reason").isNotNull())
    return clean, quarantine


def ingest_reports(spark: SparkSession, src_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean, date-partitioned report table; returns the clean rows as written."""
    out_dir = out_dir or tables.job_dir(spark, "ingest-reports")
    raw = tables.read_reports(spark, src_dir).dropDuplicates(["id"])
    clean, quarantine = split_reports(raw)
    tables.write_snapshot(quarantine, os.path.join(out_dir, "reports_quarantine"))
    tables.write_snapshot(clean, os.path.join(out_dir, "reports"), partition_by=["date"])
    written = tables.read_snapshot(spark, os.path.join(out_dir, "reports"), CLEAN_REPORTS)
    return written.select(*CLEAN_REPORTS.fieldNames())


def ingest_osm_polygons(spark: SparkSession, src_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean polygons with the bounding box of their shell; broken rings quarantined."""
    out_dir = out_dir or tables.job_dir(spark, "ingest-polygons")
    raw = tables.read_osm_polygons(spark, src_dir).dropDuplicates(["osm_id", "part"])
    ok = F.expr(geo.ring_valid_sql())
    reason = F.when(F.size("rings") == 0, F.lit("no rings")).when(~ok, F.lit("broken ring"))
    tagged = raw.withColumn("reason", reason)
    tables.write_snapshot(
        tagged.filter(F.col("reason").isNotNull()).select("osm_id", "part", "reason"),
        os.path.join(out_dir, "osm_polygons_quarantine"),
    )
    cols = geo.prepared_columns()
    clean = tagged.filter(F.col("reason").isNull()).drop("reason").select(
        "*", *[cols[c].alias(c) for c in ["xmin", "ymin", "xmax", "ymax"]]
    )
    tables.write_snapshot(clean, os.path.join(out_dir, "osm_polygons"))
    return tables.read_snapshot(spark, os.path.join(out_dir, "osm_polygons"))


def ingest_osm_points(spark: SparkSession, src_dir: str, out_dir: str | None = None) -> DataFrame:
    """Points kept once each, marked as points of interest or not."""
    out_dir = out_dir or tables.job_dir(spark, "ingest-points")
    raw = tables.read_osm_points(spark, src_dir).dropDuplicates(["osm_id"])
    tables.write_snapshot(raw.withColumn("is_poi", tags.is_poi()), os.path.join(out_dir, "osm_points"))
    return tables.read_snapshot(spark, os.path.join(out_dir, "osm_points"))
