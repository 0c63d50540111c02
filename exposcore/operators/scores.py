"""Area scores from stays.

Two weightings exist. The *pooled* weighting counts a user's stay reports
in an area over all their stays, damps that count once, and keeps only
the distinct weights of an area, so users with equal weights count once.
The *per-stay* weighting damps every stay on its own and sums all stays of
all users. Either sum is multiplied by the area's person-area ratio.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposcore.functions import scoring
from exposcore.operators import stays as st

AREA = "neighbourhood_id"


def stay_weights(reports: DataFrame, daily: bool = False) -> DataFrame:
    """Distinct (area[, date], weight_h) of the pooled weighting, in hundredths."""
    keys = [AREA] + (["date"] if daily else [])
    counts = st.stay_report_counts(reports, daily)
    return counts.select(*keys, scoring.weight_hundredths(F.col("n")).alias("weight_h")).distinct()


def stay_weights_table(reports: DataFrame) -> DataFrame:
    """Distinct (neighbourhood_id, weight) pairs with weight as a double."""
    return stay_weights(reports).select(AREA, scoring.hundredths_to_double(F.col("weight_h")).alias("weight"))


def attach_ratio(totals: DataFrame, registry: DataFrame) -> DataFrame:
    """Inner join of per-area totals with the registry's ratio; unknown areas
    drop out. The registry is small; AQE broadcasts it after measuring it."""
    ratios = registry.select(F.col("id").alias(AREA), "ratio")
    return totals.join(ratios, AREA, "inner")


def pooled_scores(reports: DataFrame, registry: DataFrame, daily: bool = False) -> DataFrame:
    """Sum of the distinct pooled weights x ratio, rounded half up to cents."""
    keys = [AREA] + (["date"] if daily else [])
    totals = stay_weights(reports, daily).groupBy(*keys).agg(F.sum("weight_h").alias("total_h"))
    scored = attach_ratio(totals, registry)
    return scored.select(*keys, scoring.score_from_hundredths(F.col("total_h"), F.col("ratio")).alias("score"))


def per_stay_totals(stays: DataFrame, keys: list[str]) -> DataFrame:
    """Sum of every stay's own weight per ``keys``, in hundredths."""
    weights = stays.select(*keys, scoring.weight_hundredths(F.col("reports")).alias("weight_h"))
    return weights.groupBy(*keys).agg(F.sum("weight_h").alias("total_h"))


def scores_from_totals(totals: DataFrame, registry: DataFrame, limit: float | None = scoring.MAX_SCORE) -> DataFrame:
    """``total_h`` x ratio, rounded half up, capped at ``limit``, as ``score``."""
    score = scoring.score_from_hundredths(F.col("total_h"), F.col("ratio"))
    if limit is not None:
        score = scoring.cap(score, limit)
    keys = [c for c in totals.columns if c != "total_h"]
    return attach_ratio(totals, registry).select(*keys, score.alias("score"))


def per_stay_scores(
    reports: DataFrame, registry: DataFrame, daily: bool = False, limit: float | None = scoring.MAX_SCORE
) -> DataFrame:
    """Sum of every stay's own weight x ratio, rounded half up, capped at ``limit``."""
    keys = [AREA] + (["date"] if daily else [])
    return scores_from_totals(per_stay_totals(st.stays(reports, daily), keys), registry, limit)


def capped(scores: DataFrame, limit: float = scoring.MAX_SCORE) -> DataFrame:
    return scores.withColumn("score", scoring.cap(F.col("score"), limit))
