"""Stays: runs of three or more consecutive reports of one user in one area.

Each user's reports form a sequence ordered by timestamp (nulls first)
and then id. A null user id is one user. Repeated rows of one id count
once. In *daily* sequences, reports without a timestamp are dropped and
each user's reports of one calendar date form their own sequence, so
stays are cut at midnight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposcore.functions.scoring import MIN_STAY_REPORTS
from exposcore.operators.sequences import POS, Sequence, same
from exposcore.functions.times import microseconds_between

ORDER = ["ts", "id"]
AREA = "neighbourhood_id"


def _keys(daily: bool) -> list[str]:
    return ["user_id", "date"] if daily else ["user_id"]


def report_sequence(reports: DataFrame, daily: bool = False) -> Sequence:
    cols = ["id", "user_id", AREA, "ts"]
    base = reports.select(*cols)
    if daily:
        base = base.filter(F.col("ts").isNotNull()).withColumn("date", F.to_date("ts"))
    return Sequence(base, _keys(daily), ORDER, dedupe_on="id")


def report_neighbours(reports: DataFrame) -> DataFrame:
    """Every distinct report with the areas of the user's two previous and two
    next reports and the timestamps of the adjacent reports."""
    seq = report_sequence(reports).with_neighbours([AREA, "ts"], depth=2)
    return seq.result().select(
        "id",
        "user_id",
        AREA,
        "ts",
        F.col(f"next1_{AREA}").alias("next_area"),
        F.col(f"next2_{AREA}").alias("second_next_area"),
        F.col(f"prev1_{AREA}").alias("prev_area"),
        F.col(f"prev2_{AREA}").alias("second_prev_area"),
        F.col("next1_ts").alias("next_ts"),
        F.col("prev1_ts").alias("prev_ts"),
    )


def is_stay_report(area="neighbourhood_id") -> F.Column:
    """True for a report whose non-null area equals that of the next two
    reports, of the previous and next, or of the previous two."""
    a = F.col(area)
    p1, p2 = F.col(f"prev1_{area}"), F.col(f"prev2_{area}")
    n1, n2 = F.col(f"next1_{area}"), F.col(f"next2_{area}")
    return (same(a, n1) & same(a, n2)) | (same(p1, a) & same(a, n1)) | (same(p2, p1) & same(p1, a))


def stay_reports(reports: DataFrame, daily: bool = False) -> DataFrame:
    """Reports that belong to a run of three or more in one area."""
    seq = report_sequence(reports, daily).with_neighbours([AREA], depth=2)
    extra = ["date"] if daily else []
    return seq.result().filter(is_stay_report()).select("id", "user_id", AREA, "ts", *extra)


def runs(reports: DataFrame, daily: bool = False, max_gap_seconds: float | None = None) -> DataFrame:
    """Reports with ``run_id``: the number of the run of equal areas they are in,
    counted within the user's sequence. A null area, a change of area and, with
    ``max_gap_seconds``, a silence longer than that or a null timestamp on
    either side start a new run."""
    seq = report_sequence(reports, daily).with_neighbours([AREA, "ts"], depth=1)
    a, p = F.col(AREA), F.col(f"prev1_{AREA}")
    start = (F.col(POS) == 1) | a.isNull() | p.isNull() | (a != p)
    if max_gap_seconds is not None:
        gap = microseconds_between("prev1_ts", "ts")
        start = start | F.col("ts").isNull() | F.col("prev1_ts").isNull() | (gap > F.lit(int(max_gap_seconds * 1_000_000)))
    seq.with_running("run_id", start.cast("long"), "sum")
    return seq.result()


def stays(
    reports: DataFrame,
    daily: bool = False,
    max_gap_seconds: float | None = None,
    min_reports: int = MIN_STAY_REPORTS,
) -> DataFrame:
    """One row per stay: a maximal run of at least ``min_reports`` reports.

    Columns: first_id, user_id, neighbourhood_id, start_ts, end_ts, reports
    (and date for daily stays). Runs are grouped with partial aggregation,
    so a very long run costs one row per block before the shuffle.
    """
    keys = _keys(daily)
    r = runs(reports, daily, max_gap_seconds).filter(F.col(AREA).isNotNull())
    g = (
        r.groupBy(*keys, "run_id")
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.max(AREA).alias(AREA),
            F.min_by("id", POS).alias("first_id"),
            F.min_by("ts", POS).alias("start_ts"),
            F.max_by("ts", POS).alias("end_ts"),
        )
        .filter(F.col("reports") >= min_reports)
    )
    extra = ["date"] if daily else []
    return g.select("first_id", "user_id", AREA, "start_ts", "end_ts", "reports", *extra)


def stay_report_counts(reports: DataFrame, daily: bool = False) -> DataFrame:
    """n = number of stay reports per (user, area), all stays pooled."""
    keys = ["user_id", AREA] + (["date"] if daily else [])
    return stay_reports(reports, daily).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
