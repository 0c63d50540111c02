"""Jobs about the people behind the reports: their trips, the notices they
asked for, and their right to be forgotten."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposcore.functions import scoring
from exposcore.operators import scores as sc
from exposcore.operators import stays as st
from exposcore.operators.sequences import Sequence
from exposcore.sources import tables

AREA = "neighbourhood_id"


def area_flows(spark: SparkSession, src_dir: str) -> DataFrame:
    """Trips from area to area per day, and the people who made them.

    A trip leads from one stay of a user to their next stay in another area,
    whatever lies between, and counts on the day that stay begins. Reports
    without a user or time are left out. Stays are a second sequence per user,
    so that the stays of a very busy user are split over tasks too."""
    reports = tables.read_reports(spark, src_dir).filter("user_id is not null and ts is not null")
    stays = st.stays(reports).select("user_id", AREA, "start_ts", "first_id")
    rows = Sequence(stays, ["user_id"], ["start_ts", "first_id"]).with_neighbours([AREA], depth=1).result()
    trips = rows.filter(F.col(f"prev1_{AREA}") != F.col(AREA))
    return trips.groupBy(F.to_date("start_ts").alias("date"), F.col(f"prev1_{AREA}").alias("from_area"), F.col(AREA).alias("to_area")).agg(
        F.count(F.lit(1)).alias("trips"), F.count_distinct("user_id").alias("users")
    )


def wants_notices() -> F.Column:
    """Whether the account's ``settings`` are a JSON object with ``notify`` true; unreadable ones are not."""
    notify = "try_variant_get(try_parse_json(settings), '$.notify', 'variant')"
    return F.expr(f"coalesce(schema_of_variant({notify}) = 'BOOLEAN' and try_variant_get({notify}, '$', 'boolean'), false)")


def daily_risk_notices(spark: SparkSession, src_dir: str) -> DataFrame:
    """For every account that wants notices and every day: the riskiest area its user stayed in.

    Everybody's stays count for how risky an area was. Areas are compared
    before scores are capped, equal ones by the smaller id."""
    registry = tables.read_neighbourhoods(spark, src_dir)
    stays = st.stays(tables.read_reports(spark, src_dir), daily=True)
    # One row per user, day and area serves both the areas' severity and the notices.
    visits = tables.materialize(
        stays.groupBy("user_id", "date", AREA).agg(F.sum(scoring.weight_hundredths(F.col("reports"))).alias("weight_h"))
    )
    totals = visits.groupBy("date", AREA).agg(F.sum("weight_h").alias("total_h"))
    scored = sc.attach_ratio(totals, registry).filter("ratio is not null")
    severity = scored.select("date", AREA, scoring.score_from_hundredths(F.col("total_h"), F.col("ratio")).alias("severity"))
    accounts = tables.read_app_users(spark, src_dir).filter(wants_notices()).select(F.col("id").alias("user_id"))
    best = (
        visits.join(accounts, "user_id", "left_semi")
        .join(severity, ["date", AREA])
        .groupBy("user_id", "date")
        .agg(F.count(F.lit(1)).alias("areas"), F.max(F.struct("severity", (-F.col(AREA)).alias("less"))).alias("worst"))
    )
    found = best.select("user_id", "date", "areas", (-F.col("worst.less")).alias(AREA), scoring.cap(F.col("worst.severity")).alias("score"))
    names = registry.select(F.col("id").alias(AREA), "name")
    return found.join(names, AREA).select("user_id", "date", "areas", AREA, "name", "score")


def erase_deleted_accounts(
    spark: SparkSession, src_dir: str, out_dir: str | None = None, score_log: DataFrame | None = None
) -> DataFrame:
    """Forget everyone who reported but has no account any more.

    Writes the report table without their reports and the daily score log
    without their influence, both as snapshots under ``out_dir`` that become
    current together. ``score_log`` is the log as stored; without one it is
    what the reports said until now. Reports without a user stay. Returns the
    areas and days that a deleted user had stays in, with how many stays went,
    how many are left, and the score that is left; no id of a deleted user is
    in any output. Run on its own output, it erases nothing."""
    release = tables.Release(spark, out_dir or tables.job_dir(spark, "erasure"))
    reports, registry = tables.read_reports(spark, src_dir), tables.read_neighbourhoods(spark, src_dir)
    accounts = tables.read_app_users(spark, src_dir).select(F.col("id").alias("user_id"))
    senders = reports.select("user_id").filter("user_id is not null").distinct()
    deleted = tables.materialize(senders.join(accounts, "user_id", "left_anti"))
    release.write(reports.join(deleted, "user_id", "left_anti").select(*reports.columns), "reports")

    stays = st.stays(reports, daily=True).select("user_id", AREA, "date", scoring.weight_hundredths(F.col("reports")).alias("weight_h"))
    # Few rows per user are left before the deleted ones are told from the others.
    visits = stays.groupBy("user_id", AREA, "date").agg(F.count(F.lit(1)).alias("stays"), F.sum("weight_h").alias("weight_h"))
    visits = visits.join(deleted.withColumn("gone", F.lit(True)), "user_id", "left").withColumn("gone", F.col("gone").isNotNull())
    kept = lambda c: F.coalesce(F.sum(F.when(~F.col("gone"), F.col(c))), F.lit(0))
    totals = visits.groupBy(AREA, "date").agg(
        F.coalesce(F.sum(F.when(F.col("gone"), F.col("stays"))), F.lit(0)).alias("erased_stays"),
        kept("stays").alias("remaining_stays"), kept("weight_h").alias("total_h"), F.sum("weight_h").alias("before_h"),
    )
    scored = tables.materialize(sc.attach_ratio(totals, registry))
    score = lambda c: scoring.cap(scoring.score_from_hundredths(F.col(c), F.col("ratio")))
    changed = scored.filter("erased_stays > 0").select(
        AREA, "date", "erased_stays", "remaining_stays", F.when(F.col("remaining_stays") > 0, score("total_h")).alias("score")
    )
    if score_log is None:
        score_log = scored.select(AREA, score("before_h").alias("score"), "date")
    log = score_log.select(AREA, "score", "date").join(changed.select(AREA, "date"), [AREA, "date"], "left_anti")
    release.write(log.unionByName(changed.filter("remaining_stays > 0").select(AREA, "score", "date")), "daily_score_log")
    changed = release.write(changed, "erased")
    release.commit()
    return changed
