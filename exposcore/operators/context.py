"""Context of a stay: where the user lives, and when the stay happened.

Homes: a user's home in a given week is the area holding most of their
night-time reports that week (ties go to the smaller area id), provided
they sent at least ``MIN_HOME_NIGHT_REPORTS`` there. Stays at home say
little about exposure to other people and can be left out of the scores.

Time of day: a stay that starts in a weekday rush hour counts more, one
that starts at night counts less. Traffic or weather, when available as a
table of factors per area and hour, multiply in the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposcore.functions import scoring
from exposcore.operators import stays as st
from exposcore.functions.times import hour_of

AREA = "neighbourhood_id"
# Night hours: from NIGHT_START to NIGHT_END (exclusive), local phone time.
NIGHT_START, NIGHT_END = 22, 6
# Night reports in one area within a week needed to call it home (two hours).
MIN_HOME_NIGHT_REPORTS = 8
# Weekday hours of morning and evening rush, [start, end).
RUSH_HOURS = [(7, 10), (16, 19)]
RUSH_FACTOR = 1.25
NIGHT_FACTOR = 0.75


def is_night(ts: F.Column) -> F.Column:
    h = F.hour(ts)
    return (h >= NIGHT_START) | (h < NIGHT_END)


def week_of(ts_or_date: F.Column) -> F.Column:
    return F.to_date(F.date_trunc("week", ts_or_date))


def homes(reports: DataFrame, min_reports: int = MIN_HOME_NIGHT_REPORTS) -> DataFrame:
    """(user_id, week, home_id): each user's home area per week."""
    night = reports.dropDuplicates(["id"]).filter(
        F.col("ts").isNotNull() & F.col(AREA).isNotNull() & is_night(F.col("ts"))
    )
    counts = night.groupBy("user_id", week_of(F.col("ts")).alias("week"), AREA).agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("user_id", "week").agg(
        F.max_by(AREA, F.struct(F.col("n"), -F.col(AREA))).alias("home_id"),
        F.max("n").alias("n"),
    )
    return best.filter(F.col("n") >= min_reports).select("user_id", "week", "home_id")


def stays_away_from_home(reports: DataFrame, daily: bool = True) -> DataFrame:
    """Stays whose area is not the user's home of that week."""
    s = st.stays(reports, daily=daily).withColumn("week", week_of(F.col("start_ts")))
    h = homes(reports)
    joined = s.join(h, ["user_id", "week"], "left")
    return joined.filter(F.col("home_id").isNull() | (F.col("home_id") != F.col(AREA))).drop("home_id", "week")


def time_factor(ts: F.Column) -> F.Column:
    """Weight multiplier for a stay starting at ``ts``."""
    h = F.hour(ts)
    weekday = F.dayofweek(ts).between(2, 6)
    rush = weekday & F.lit(False)
    for a, b in RUSH_HOURS:
        rush = rush | (weekday & (h >= a) & (h < b))
    return F.when(rush, F.lit(RUSH_FACTOR)).when(is_night(ts), F.lit(NIGHT_FACTOR)).otherwise(F.lit(1.0))


def combined_conditions(conditions: DataFrame) -> DataFrame:
    """One factor per area and hour: traffic times weather, repeated rows once, unmeasured ones left out."""
    once = conditions.groupBy(AREA, "hour_start", "kind").agg(F.max("factor").alias("factor"))
    return once.groupBy(AREA, "hour_start").agg(F.product("factor").alias("factor"))


def adjusted_daily_scores(
    stays: DataFrame, registry: DataFrame, conditions: DataFrame | None = None, limit: float = scoring.MAX_SCORE
) -> DataFrame:
    """Per-stay weights times context factors, summed per area and day, times
    ratio, rounded half up and capped. ``conditions`` (neighbourhood_id,
    hour_start, factor; one row per area and hour) adds external factors such
    as traffic or weather; where it has none, they count as 1."""
    s = stays.withColumn("factor", time_factor(F.col("start_ts")))
    if conditions is not None:
        c = conditions.select(AREA, "hour_start", F.col("factor").alias("_cf"))
        s = s.withColumn("hour_start", hour_of("start_ts")).join(c, [AREA, "hour_start"], "left")
        s = s.withColumn("factor", F.col("factor") * F.coalesce(F.col("_cf"), F.lit(1.0))).drop("_cf", "hour_start")
    w = scoring.weight_hundredths(F.col("reports")).cast("double") * F.col("factor")
    totals = s.groupBy(AREA, "date").agg(F.sum(w).alias("total_h"))
    ratios = registry.select(F.col("id").alias(AREA), "ratio")
    score = F.floor(F.col("total_h") * F.col("ratio") + F.lit(0.5)).cast("double") / F.lit(100.0)
    return totals.join(ratios, AREA).select(AREA, "date", scoring.cap(score, limit).alias("score"))
