"""Jobs over stays and scores."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exposcore.functions import scoring
from exposcore.operators import scores as sc
from exposcore.operators import stays as st
from exposcore.sources import schemas, tables
from exposcore.functions.times import microseconds_between

AREA = "neighbourhood_id"
# Rank accuracy of the approximate percentiles: relative rank error 1/accuracy.
PERCENTILE_ACCURACY = 10_000


def report_neighbours(spark: SparkSession, src_dir: str) -> DataFrame:
    return st.report_neighbours(tables.read_reports(spark, src_dir))


def stay_reports(spark: SparkSession, src_dir: str) -> DataFrame:
    return st.stay_reports(tables.read_reports(spark, src_dir))


def stay_report_counts(spark: SparkSession, src_dir: str) -> DataFrame:
    return st.stay_report_counts(tables.read_reports(spark, src_dir))


def stay_weights(spark: SparkSession, src_dir: str) -> DataFrame:
    return sc.stay_weights_table(tables.read_reports(spark, src_dir))


def stays(spark: SparkSession, src_dir: str) -> DataFrame:
    return st.stays(tables.read_reports(spark, src_dir))


def stays_max_gap(spark: SparkSession, src_dir: str, max_gap_minutes: float = 30.0, min_reports: int = 3) -> DataFrame:
    return st.stays(tables.read_reports(spark, src_dir), max_gap_seconds=max_gap_minutes * 60.0, min_reports=min_reports)


def neighbourhood_scores(spark: SparkSession, src_dir: str) -> DataFrame:
    reports = tables.read_reports(spark, src_dir)
    return sc.pooled_scores(reports, tables.read_neighbourhoods(spark, src_dir))


def neighbourhood_scores_documented(spark: SparkSession, src_dir: str) -> DataFrame:
    reports = tables.read_reports(spark, src_dir)
    return sc.per_stay_scores(reports, tables.read_neighbourhoods(spark, src_dir))


def capped_scores(spark: SparkSession, src_dir: str) -> DataFrame:
    return sc.capped(neighbourhood_scores(spark, src_dir))


def daily_scores(spark: SparkSession, src_dir: str) -> DataFrame:
    reports = tables.read_reports(spark, src_dir)
    return sc.pooled_scores(reports, tables.read_neighbourhoods(spark, src_dir), daily=True).select(
        AREA, "date", "score"
    )


def daily_scores_documented(spark: SparkSession, src_dir: str) -> DataFrame:
    reports = tables.read_reports(spark, src_dir)
    return sc.per_stay_scores(reports, tables.read_neighbourhoods(spark, src_dir), daily=True).select(
        AREA, "date", "score"
    )


def area_visitors_daily(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per area and day: users with a stay (the null user counts as one),
    number of stays and number of stay reports."""
    s = st.stays(tables.read_reports(spark, src_dir), daily=True)
    return s.groupBy(AREA, "date").agg(
        F.count_distinct(F.struct("user_id")).alias("visitors"),
        F.count(F.lit(1)).alias("stays"),
        F.sum("reports").alias("stay_reports"),
    )


def user_stay_summary(spark: SparkSession, src_dir: str) -> DataFrame:
    s = st.stays(tables.read_reports(spark, src_dir)).filter(F.col("user_id").isNotNull())
    return s.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("stays"),
        F.sum("reports").alias("stay_reports"),
        F.count_distinct(AREA).alias("areas"),
        F.max("reports").alias("longest"),
    )


def approx_stay_length_quantiles(spark: SparkSession, src_dir: str) -> DataFrame:
    """Median and 90th percentile stay length per area, from a mergeable
    quantile sketch (no sort of all stays of an area)."""
    s = st.stays(tables.read_reports(spark, src_dir))
    q = F.percentile_approx("reports", [0.5, 0.9], PERCENTILE_ACCURACY)
    g = s.groupBy(AREA).agg(F.count(F.lit(1)).alias("stays"), q.alias("q"))
    return g.select(AREA, "stays", F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90"))


def top_daily_risk_areas(spark: SparkSession, src_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` highest documented daily scores of each day."""
    d = daily_scores_documented(spark, src_dir).filter(F.col("score").isNotNull())
    w = Window.partitionBy("date").orderBy(F.col("score").desc(), F.col(AREA).asc())
    ranked = d.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("date", F.col("rank").cast("int").alias("rank"), AREA, "score")


def area_score_trend(spark: SparkSession, src_dir: str) -> DataFrame:
    """Change of each area's documented daily score since its previous scored day."""
    d = daily_scores_documented(spark, src_dir)
    w = Window.partitionBy(AREA).orderBy("date")
    prev_score = F.lag("score").over(w)
    return d.select(
        AREA,
        "date",
        "score",
        F.lag("date").over(w).alias("prev_date"),
        (F.col("score") - prev_score).alias("change"),
    )


def write_daily_score_log(scores: DataFrame, log_dir: str) -> None:
    """Replace the log partitions of the days present in ``scores``."""
    tables.overwrite_partitions(scores.select(AREA, "score", "date"), log_dir, ["date"])


def read_score_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """The score log, without the rows that mark days as written."""
    return spark.read.schema(schemas.SCORE_LOG).parquet(log_dir).filter(F.col(AREA).isNotNull())


def marks_of_logged_days(spark: SparkSession, log_dir: str) -> DataFrame:
    """A row without an area for every day in the log, so that writing it with
    new scores also replaces the days that have no scores any more."""
    if not tables.exists(spark, log_dir):
        return spark.createDataFrame([], "date date")
    days = [r["date"] for r in spark.read.schema(schemas.SCORE_LOG).parquet(log_dir).select("date").distinct().collect()]
    return spark.createDataFrame([(day,) for day in days], "date date")


def score_log_for_date(
    spark: SparkSession, src_dir: str, day: datetime.date | str = "2026-03-10", log_dir: str | None = None
) -> DataFrame:
    """Write one day's documented scores into the daily score log, replacing
    that day's partition only, and return the partition as written."""
    day = datetime.date.fromisoformat(day) if isinstance(day, str) else day
    log_dir = log_dir or tables.job_dir(spark, "daily-score-log")
    scores = daily_scores_documented(spark, src_dir).filter(F.col("date") == F.lit(day))
    # A row without an area, so that a day without stays also replaces what the partition held.
    types = dict(scores.select(AREA, "score").dtypes)
    mark = spark.range(1).select(F.lit(None).cast(types[AREA]).alias(AREA), F.lit(None).cast(types["score"]).alias("score"), F.lit(day).alias("date"))
    write_daily_score_log(scores.select(AREA, "score", "date").unionByName(mark), log_dir)
    return read_score_log(spark, log_dir).filter(F.col("date") == F.lit(day)).select(AREA, "score", "date")


def stay_scores_weighted_hundredths(reports: DataFrame) -> DataFrame:
    """Per-stay weight in hundredths, for reuse by other jobs."""
    s = st.stays(reports)
    return s.withColumn("weight_h", scoring.weight_hundredths(F.col("reports")))


def home_area_exclusion(spark: SparkSession, src_dir: str) -> DataFrame:
    """Documented daily scores without the stays users make in their own
    home area (detected per week from night-time reports)."""
    from exposcore.operators import context

    reports = tables.read_reports(spark, src_dir)
    away = context.stays_away_from_home(reports, daily=True)
    totals = (
        away.select(AREA, "date", scoring.weight_hundredths(F.col("reports")).alias("weight_h"))
        .groupBy(AREA, "date")
        .agg(F.sum("weight_h").alias("total_h"))
    )
    scored = sc.attach_ratio(totals, tables.read_neighbourhoods(spark, src_dir))
    score = scoring.cap(scoring.score_from_hundredths(F.col("total_h"), F.col("ratio")))
    return scored.select(AREA, "date", score.alias("score"))


def context_adjusted_scores(spark: SparkSession, src_dir: str) -> DataFrame:
    """Documented daily scores with each stay weighted by when it started
    (weekday rush hours count more, nights less) and by the traffic and
    weather in its area in that hour."""
    from exposcore.operators import context

    conditions = context.combined_conditions(tables.read_table(spark, src_dir, "conditions"))

    reports = tables.read_reports(spark, src_dir)
    s = st.stays(reports, daily=True)
    return context.adjusted_daily_scores(s, tables.read_neighbourhoods(spark, src_dir), conditions)


def user_homes(spark: SparkSession, src_dir: str) -> DataFrame:
    """Each user's home area per week: the area of most night-time reports."""
    from exposcore.operators import context

    return context.homes(tables.read_reports(spark, src_dir))


def area_exposure_minutes(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per area and day: minutes users spent in stays (first to last report
    of each stay), stays, and distinct users (the null user counts as one)."""
    s = st.stays(tables.read_reports(spark, src_dir), daily=True)
    minutes = microseconds_between("start_ts", "end_ts") / F.lit(60e6)
    return s.groupBy(AREA, "date").agg(
        F.sum(minutes).alias("stay_minutes"),
        F.count(F.lit(1)).alias("stays"),
        F.count_distinct(F.struct("user_id")).alias("users"),
    )
