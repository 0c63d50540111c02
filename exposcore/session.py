"""Session settings the jobs are designed for.

Adaptive execution re-plans joins and partition counts from measured
sizes: it turns a sort-merge join into a broadcast only after measuring the
small side, splits skewed join partitions, and coalesces small shuffle
partitions. The checkpoint folder must be visible to every executor.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "2000",
}


def builder(app_name: str = "exposcore", checkpoint_dir: str | None = None, **overrides) -> SparkSession.Builder:
    """A session builder with the recommended settings; ``overrides`` win."""
    b = SparkSession.builder.appName(app_name)
    for key, value in {**RECOMMENDED, **{k.replace("__", "."): v for k, v in overrides.items()}}.items():
        b = b.config(key, value)
    if checkpoint_dir:
        b = b.config("spark.checkpoint.dir", checkpoint_dir)
    return b
