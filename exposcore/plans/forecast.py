"""Tomorrow's severity of every area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposcore.operators import stays as st
from exposcore.functions import scoring
from exposcore.sources import tables

AREA = "neighbourhood_id"
#: Days before the latest one that are forecast too, so that errors can be seen.
SHOWN_DAYS = 6
#: Days that a forecast looks back on.
MEMORY_DAYS = 7


def severities(spark: SparkSession, src_dir: str, days: int) -> DataFrame:
    """Severity of every area with a ratio on the latest ``days`` dates and the day after, 0 without a stay.

    ``actual`` is neither rounded nor capped, and null on the day after."""
    reports, registry = tables.read_reports(spark, src_dir), tables.read_neighbourhoods(spark, src_dir)
    last = F.lit(reports.agg(F.to_date(F.max("ts"))).first()[0]).cast("date")
    first = F.date_sub(last, days - 1)
    recent = reports.filter(F.col("ts") >= first.cast("timestamp_ntz"))
    weights = st.stays(recent, daily=True).groupBy(AREA, "date").agg(F.sum(scoring.weight_hundredths(F.col("reports"))).alias("weight_h"))
    rows = registry.filter("ratio is not null").select(F.col("id").alias(AREA), "ratio", F.explode(F.sequence(first, F.date_add(last, 1))).alias("date"))
    severity = F.coalesce(F.col("weight_h"), F.lit(0)) / 100.0 * F.col("ratio")
    return rows.join(weights, [AREA, "date"], "left").select(AREA, "date", F.when(F.col("date") <= last, severity).alias("actual"))


def forecast_area_severity(spark: SparkSession, src_dir: str) -> DataFrame:
    """Forecast and actual severity per area, for the latest week and the day after.

    An area is expected to have its usual share, over the last week, of the
    severity that all areas together had the day before. This follows a general
    rise or fall at once, but not the chance ups and downs of a single area.
    Nothing from a date or later enters its forecast."""
    shown = SHOWN_DAYS + 1
    rows = tables.materialize(severities(spark, src_dir, shown + MEMORY_DAYS))
    # Every day counts for the days that look back on it.
    looked_at = F.explode(F.sequence(F.lit(1), F.lit(MEMORY_DAYS))).alias("ago")
    past = rows.filter("actual is not null").select(AREA, F.col("date").alias("day"), "actual", looked_at)
    past = past.withColumn("date", F.date_add("day", F.col("ago"))).groupBy(AREA, "date").agg(
        F.sum("actual").alias("week"), F.sum(F.when(F.col("ago") == 1, F.col("actual"))).alias("yesterday")
    )
    level = past.groupBy("date").agg(F.try_divide(F.sum("yesterday"), F.sum("week")).alias("level"))
    forecast = past.join(level, "date").select(AREA, "date", F.coalesce(F.col("week") * F.col("level"), F.lit(0.0)).alias("forecast"))
    start = rows.agg(F.date_sub(F.max("date"), shown)).first()[0]
    return rows.filter(F.col("date") >= F.lit(start).cast("date")).join(forecast, [AREA, "date"]).select(AREA, "date", "forecast", "actual")
