"""Scoring arithmetic as Spark column expressions.

Weights and scores are rounded half up to two places. Weights are carried
as whole hundredths in a long, so that summing them is exact and the final
rounding sees the true sum.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reports needed for a stay (three reports 15 minutes apart cover 45-60 minutes).
MIN_STAY_REPORTS = 3
# Exponent that damps long stays: weight = (n - 3) ** 0.25 + 1.
DAMPING_EXPONENT = 0.25
# Highest severity a score may reach.
MAX_SCORE = 10.0


def weight_hundredths(n: Column, base: int = MIN_STAY_REPORTS, exponent: float = DAMPING_EXPONENT) -> Column:
    """round((n - base) ** exponent + 1, 2) * 100, rounded half up, as a long.

    ``n`` must be at least ``base``; the power of a negative base is NaN.
    """
    w = F.pow(n.cast("double") - F.lit(float(base)), F.lit(exponent)) + F.lit(1.0)
    return F.floor(w * F.lit(100.0) + F.lit(0.5)).cast("long")


def hundredths_to_double(h: Column) -> Column:
    return h.cast("double") / F.lit(100.0)


def score_from_hundredths(total_hundredths: Column, ratio: Column) -> Column:
    """round(total * ratio, 2), half up, where total is in hundredths.

    A null ratio gives a null score.
    """
    return F.floor(total_hundredths.cast("double") * ratio + F.lit(0.5)).cast("double") / F.lit(100.0)


def cap(score: Column, limit: float = MAX_SCORE) -> Column:
    """Limit a score to ``limit``; a null score stays null (``least`` would not)."""
    return F.when(score > F.lit(limit), F.lit(limit)).otherwise(score)
