"""Tracing exposure from known infected users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from exposcore.operators import stays as st
from exposcore.operators.exposures import exposures
from exposcore.sources import tables

#: A silence longer than this ends a stay: nobody knows where the phone was.
MAX_GAP_SECONDS = 1800.0


def trace_exposures(spark: SparkSession, src_dir: str, cases: DataFrame) -> DataFrame:
    """Everyone exposed to ``cases`` (``user_id``), directly or through others: when, where and by whom."""
    reports = tables.read_reports(spark, src_dir).filter("user_id is not null")
    return exposures(st.stays(reports, max_gap_seconds=MAX_GAP_SECONDS), cases)
