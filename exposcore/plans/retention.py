"""Keeping location reports no longer than they are needed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposcore.functions import scoring
from exposcore.operators import scores as sc
from exposcore.operators import stays as st
from exposcore.sources import tables

AREA = "neighbourhood_id"
#: Days before the latest report's date that keep their reports.
KEEP_DAYS = 6


def stay_counts(reports: DataFrame) -> DataFrame:
    """How many daily stays of each ``length``, in reports, every area had on every date."""
    stays = st.stays(reports, daily=True)
    return stays.groupBy(AREA, "date", F.col("reports").alias("length")).agg(F.count(F.lit(1)).alias("stays"))


def scores_from_counts(counts: DataFrame, registry: DataFrame) -> DataFrame:
    """Documented daily scores of the areas and dates in a table of stay counts."""
    weight = F.col("stays") * scoring.weight_hundredths(F.col("length"))
    totals = counts.groupBy(AREA, "date").agg(F.sum(weight).alias("total_h"))
    score = scoring.cap(scoring.score_from_hundredths(F.col("total_h"), F.col("ratio")))
    return sc.attach_ratio(totals, registry).select(AREA, "date", score.alias("score"))


def _added(*counts: DataFrame) -> DataFrame:
    rows = counts[0]
    for more in counts[1:]:
        rows = rows.unionByName(more)
    return rows.groupBy(AREA, "date", "length").agg(F.sum("stays").alias("stays"))


def retire_old_reports(
    spark: SparkSession, src_dir: str, out_dir: str | None = None, earlier: DataFrame | None = None, keep_days: int = KEEP_DAYS
) -> DataFrame:
    """Delete old location reports, but keep what past scores follow from.

    Reports dated more than ``keep_days`` days before the latest one, and those
    without a time, leave the report table. Of the old dates only anonymous
    stay counts remain. ``earlier`` holds the counts that a previous run
    returned; they are kept, and stays of late reports are added to them. The
    new ``reports`` and ``stay_counts`` are snapshots under ``out_dir`` that
    become current together, once the daily scores that follow from them are
    found to equal those before. Returns the stay counts."""
    release = tables.Release(spark, out_dir or tables.job_dir(spark, "retention"))
    reports, registry = tables.read_reports(spark, src_dir), tables.read_neighbourhoods(spark, src_dir)
    last = reports.agg(F.to_date(F.max("ts"))).first()[0]
    border = F.date_sub(F.lit(last).cast("date"), keep_days)
    before = tables.materialize(_added(*[c for c in (stay_counts(reports), earlier) if c is not None]))
    old = before.filter(F.col("date") < border)
    left = release.write(reports.filter(F.to_date("ts") >= border), "reports")
    counts = release.write(old, "stay_counts")

    was = scores_from_counts(before, registry).withColumnRenamed("score", "was")
    now = scores_from_counts(_added(counts, stay_counts(left)), registry)
    changed = was.join(now.withColumn("there", F.lit(True)), [AREA, "date"], "full").filter(~F.col("was").eqNullSafe(F.col("score")) | F.col("there").isNull())
    if not changed.isEmpty():
        raise RuntimeError("daily scores would change without the old reports; the report table stays as it was")
    release.commit()
    return counts
