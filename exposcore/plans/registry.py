"""Refreshing the area registry, its links and the score log.

``Refresh`` flags areas with children, recomputes the ratio of
every small area, registers each newly discovered division once and
stores parent-to-descendant links. Both tables are written as new
snapshots, never in place, and become current together, so a stopped run
leaves the previous ones current and a rerun on its own output adds nothing.
``continue_analysis`` starts from what the last run left and scores only
the days that reports arrived for since.
"""

from __future__ import annotations

import datetime
import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exposcore.operators import hierarchy as hi
from exposcore.operators import scores as sc
from exposcore.operators.landuse import AREA_KEY, registry_osm_id
from exposcore.plans import areas
from exposcore.plans.scoring import marks_of_logged_days, read_score_log, write_daily_score_log
from exposcore.sources import schemas, tables
from exposcore.sources.dumps import import_dumps

REGISTRY_COLUMNS = schemas.NEIGHBOURHOODS.fieldNames()


def refreshed_registry(
    spark: SparkSession, src_dir: str, registry: DataFrame, h: areas.Hierarchy, documented: bool = False
) -> DataFrame:
    """The new registry rows (not yet written)."""
    flags = h.flags()
    reg = registry.withColumn("_osm", registry_osm_id())
    held = reg.select(F.col("_osm").alias("osm_id")).filter(F.col("osm_id").isNotNull()).distinct()
    new_osm = h.edges.select(F.col("child_osm_id").alias("osm_id")).distinct().join(held, "osm_id", "left_anti")
    parts = tables.read_osm_polygons(spark, src_dir).join(new_osm, "osm_id", "left_semi")
    new = new_osm.join(flags, "osm_id", "left").join(hi.lowest_part_names(parts), "osm_id", "left")

    # Ratios of the small areas, old and new, computed once per map id. Written before
    # stored and added rows both join them, so that the plan of the land use is built once.
    small_old = reg.filter((F.col("is_big") == F.lit(False)) & F.col("_osm").isNotNull()).select(F.col("_osm").alias(AREA_KEY))
    small_new = new.filter(F.col("is_big") == F.lit(False)).select(F.col("osm_id").alias(AREA_KEY))
    ratios = tables.materialize(
        areas.ratios_by_area(spark, src_dir, small_old.unionByName(small_new), documented, h.prepared).select(
            F.col(AREA_KEY).alias("_osm"), F.col("ratio").alias("_new_ratio")
        )
    )

    old = (
        reg.join(flags.select(F.col("osm_id").alias("_osm"), F.col("has_children").alias("_hc")), "_osm", "left")
        .join(ratios, "_osm", "left")
        .select(
            "id",
            F.when(F.col("is_big") == F.lit(False), F.col("_new_ratio")).otherwise(F.col("ratio")).alias("ratio"),
            F.coalesce(F.col("_hc"), F.lit(False)).alias("has_children"),
            "live_count", "name", "osm_id", "is_relation", "is_big",
        )
    )
    max_id = registry.agg(F.max("id")).first()[0] or 0
    numbered = hi.consecutive_ids(new, "osm_id", int(max_id), name="id")
    added = numbered.join(ratios.withColumnRenamed("_osm", "osm_id"), "osm_id", "left").select(
        "id",
        F.when(F.col("is_big") == F.lit(False), F.col("_new_ratio")).alias("ratio"),
        "has_children",
        F.lit(0).alias("live_count"),
        "name",
        F.col("osm_id").cast("string").alias("osm_id"),
        (F.col("osm_id") < 0).alias("is_relation"),
        "is_big",
    )
    return old.unionByName(added).select(*REGISTRY_COLUMNS)


def area_links(registry: DataFrame, stored_links: DataFrame, edges: DataFrame) -> DataFrame:
    """Links between registry ids: every id holding a parent map id links to
    every id holding the child map id; stored links of parents without a
    map id are kept; repeats collapse."""
    ids = registry.select("id", registry_osm_id().alias("_osm")).filter(F.col("_osm").isNotNull())
    fresh = (
        edges.join(ids.select(F.col("id").alias("parent_id"), F.col("_osm").alias("parent_osm_id")), "parent_osm_id")
        .join(ids.select(F.col("id").alias("child_id"), F.col("_osm").alias("child_osm_id")), "child_osm_id")
        .select("parent_id", "child_id")
    )
    refreshed_parents = registry.filter(F.col("osm_id").isNotNull()).select(F.col("id").alias("parent_id"))
    kept = stored_links.select("parent_id", "child_id").join(refreshed_parents, "parent_id", "left_anti")
    return fresh.unionByName(kept).distinct()


class Refresh:
    """One refresh of the registry and links, written as snapshots under ``out_dir``.

    It starts from the registry and links given, by default those in
    ``src_dir``. With a ``release``, the snapshots are part of that and
    become current when its owner commits it."""

    def __init__(
        self,
        spark: SparkSession,
        src_dir: str,
        out_dir: str | None = None,
        documented: bool = False,
        registry: DataFrame | None = None,
        links: DataFrame | None = None,
        release: tables.Release | None = None,
    ):
        self.spark = spark
        self.out_dir = release.folder if release else out_dir or tables.job_dir(spark, "refresh")
        self.stored = tables.read_neighbourhoods(spark, src_dir) if registry is None else registry
        self.h = areas.Hierarchy(spark, src_dir, self.stored)
        writes = release or tables.Release(spark, self.out_dir)
        self.registry = writes.write(refreshed_registry(spark, src_dir, self.stored, self.h, documented), "neighbourhoods")
        links = tables.read_area_links(spark, src_dir) if links is None else links
        self.links = writes.write(area_links(self.registry, links, self.h.edges), "area_links")
        if release is None:
            writes.commit()


def refresh_areas(spark: SparkSession, src_dir: str, out_dir: str | None = None) -> DataFrame:
    return Refresh(spark, src_dir, out_dir).registry


def write_area_links(spark: SparkSession, src_dir: str, out_dir: str | None = None) -> DataFrame:
    return Refresh(spark, src_dir, out_dir).links


def stale_area_links(spark: SparkSession, src_dir: str) -> DataFrame:
    """Stored links that a refresh would remove."""
    r = Refresh(spark, src_dir)
    stored = tables.read_area_links(spark, src_dir)
    pairs = stored.groupBy("parent_id", "child_id").agg(F.count(F.lit(1)).alias("copies"))
    gone = pairs.join(r.links, ["parent_id", "child_id"], "left_anti")
    known = r.stored.select(F.col("id").alias("child_id")).withColumn("_known", F.lit(True))
    return gone.join(known, "child_id", "left").select(
        "parent_id", "child_id", "copies", F.col("_known").isNull().alias("child_missing")
    )


def registry_changes(spark: SparkSession, src_dir: str) -> DataFrame:
    """What a refresh changes: ratio and child-flag changes of stored rows, and added rows."""
    r = Refresh(spark, src_dir)
    old = r.stored.select("id", "osm_id", F.col("ratio").alias("old_ratio"), F.col("has_children").alias("old_has_children"))
    new = r.registry.select("id", F.col("osm_id").alias("_new_osm"), F.col("ratio").alias("new_ratio"), F.col("has_children").alias("new_has_children"))
    both = old.join(new, "id", "inner")
    changed = both.filter(
        ~F.col("old_ratio").eqNullSafe(F.col("new_ratio")) | ~F.col("old_has_children").eqNullSafe(F.col("new_has_children"))
    ).select("osm_id", "id", "old_ratio", "new_ratio", "old_has_children", "new_has_children", F.lit(False).alias("is_new"))
    added = new.join(old.select("id"), "id", "left_anti").select(
        F.col("_new_osm").alias("osm_id"), "id",
        F.lit(None).cast("double").alias("old_ratio"), "new_ratio",
        F.lit(None).cast("boolean").alias("old_has_children"), "new_has_children",
        F.lit(True).alias("is_new"),
    )
    return changed.unionByName(added)


def subtree_daily_scores(spark: SparkSession, src_dir: str) -> DataFrame:
    """Daily documented scores summed over each big area's descendants."""
    from exposcore.plans.scoring import daily_scores_documented

    registry = tables.read_neighbourhoods(spark, src_dir)
    h = areas.Hierarchy(spark, src_dir, registry)
    ids = registry.select("id", registry_osm_id().alias("_osm"))
    big = registry.filter(F.col("is_big") == F.lit(True)).select(F.col("id").alias("neighbourhood_id"), registry_osm_id().alias("parent_osm_id"))
    desc = (
        big.join(h.edges, "parent_osm_id")
        .join(ids.select(F.col("id").alias("child_id"), F.col("_osm").alias("child_osm_id")), "child_osm_id")
        .select("neighbourhood_id", "child_id")
        .distinct()
    )
    daily = daily_scores_documented(spark, src_dir).filter(F.col("score").isNotNull()).select(
        F.col("neighbourhood_id").alias("child_id"), "date", "score"
    )
    return desc.join(daily, "child_id").groupBy("neighbourhood_id", "date").agg(
        F.sum("score").alias("total"), F.count(F.lit(1)).alias("areas")
    )


def run_analysis(
    spark: SparkSession,
    src_dir: str,
    run_date: datetime.date | str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """The scheduled run: refresh the registry, score all history with the
    refreshed ratios, stamp the run date and append the rows to the score log.
    Returns the rows this run appended. ``run_date`` None means today (UTC)."""
    if run_date is None:
        run_date = datetime.datetime.now(datetime.timezone.utc).date()
    run_date = datetime.date.fromisoformat(run_date) if isinstance(run_date, str) else run_date
    r = Refresh(spark, src_dir, out_dir)
    reports = tables.read_reports(spark, src_dir)
    rows = sc.pooled_scores(reports, r.registry).withColumn("date", F.lit(run_date))
    batch_dir = os.path.join(r.out_dir, "score_runs")
    tables.write_snapshot(rows.select("neighbourhood_id", "score", "date"), batch_dir)
    batch = tables.read_snapshot(spark, batch_dir, schemas.SCORE_LOG)
    tables.append_partitioned(batch, os.path.join(r.out_dir, "score_log"), ["date"])
    return batch


def run_analysis_documented(spark: SparkSession, src_dir: str, out_dir: str | None = None) -> DataFrame:
    """The run as described in prose: refresh with documented ratios, then
    overwrite each scored day's partition of the score log with capped daily
    per-stay scores. Returns the scored days' rows."""
    r = Refresh(spark, src_dir, out_dir, documented=True)
    reports = tables.read_reports(spark, src_dir)
    daily = sc.per_stay_scores(reports, r.registry, daily=True)
    log_dir = os.path.join(r.out_dir, "daily_score_log")
    write_daily_score_log(daily.unionByName(marks_of_logged_days(spark, log_dir), allowMissingColumns=True), log_dir)
    return read_score_log(spark, log_dir).select("neighbourhood_id", "date", "score")


def _on_days(column: str, days: list[datetime.date]) -> Column:
    """Whether a time lies on one of these days, as ranges that a scan can skip by."""
    ranges: list[list[datetime.date]] = []
    for day in sorted(days):
        if ranges and ranges[-1][1] == day:
            ranges[-1][1] += datetime.timedelta(days=1)
        else:
            ranges.append([day, day + datetime.timedelta(days=1)])
    at = lambda day: F.lit(day.isoformat()).cast("timestamp_ntz")
    return reduce(lambda a, b: a | b, [(F.col(column) >= at(a)) & (F.col(column) < at(b)) for a, b in ranges], F.lit(False))


def continue_analysis(spark: SparkSession, src_dir: str, state_dir: str, reports: DataFrame | None = None) -> DataFrame:
    """One documented run that goes on from the last one in ``state_dir``.

    The first run reads the registry and links of ``src_dir`` and scores every
    day. Later ones start from what the last left there and score only days
    on which reports fall that arrived since, known by their higher ids; late
    reports so reach old days. A day whose stays are all gone loses its rows;
    other days keep theirs. Registry, links and log become current together
    when everything is written: a run that stops earlier changes nothing and
    can simply be started again. Returns the whole log, as ``daily_log`` does.
    """
    last = tables.release_notes(spark, state_dir)
    registry = links = None
    if last:
        registry = tables.read_snapshot(spark, os.path.join(state_dir, "neighbourhoods"), schemas.NEIGHBOURHOODS)
        links = tables.read_snapshot(spark, os.path.join(state_dir, "area_links"))
    last = last or {"run": 0, "last_report": None, "days": {}}
    reports = tables.read_reports(spark, src_dir) if reports is None else reports

    new = reports if last["last_report"] is None else reports.filter(F.col("id") > last["last_report"])
    newest = new.agg(F.max("id")).first()[0]
    # One row per day that something arrived for.
    days = [r["day"] for r in new.select(F.to_date("ts").alias("day")).filter("day is not null").distinct().collect()]

    release = tables.Release(spark, state_dir)
    r = Refresh(spark, src_dir, documented=True, registry=registry, links=links, release=release)
    run = last["run"] + 1
    scores = sc.per_stay_scores(reports.filter(_on_days("ts", days)), r.registry, daily=True)
    scores = release.write(scores.select("neighbourhood_id", "score", "date", F.lit(run).alias("run")).repartition("date"), "score_log")
    written = {x["date"].isoformat(): release.name for x in scores.select("date").distinct().collect()}
    kept = {day: name for day, name in last["days"].items() if datetime.date.fromisoformat(day) not in days}
    release.commit({"run": run, "last_report": newest if newest is not None else last["last_report"], "days": kept | written})
    return daily_log(spark, state_dir)


def daily_log(spark: SparkSession, state_dir: str) -> DataFrame:
    """The daily score log that ``continue_analysis`` keeps: neighbourhood_id,
    date, score and the number of the run that wrote the row."""
    notes = tables.release_notes(spark, state_dir) or {"days": {}}
    schema = "neighbourhood_id long, score double, date date, run int"
    by_write: dict[str, list[str]] = {}
    for day, name in notes["days"].items():
        by_write.setdefault(name, []).append(day)
    parts = [
        spark.read.schema(schema).parquet(os.path.join(state_dir, "score_log", name)).filter(F.col("date").isin([datetime.date.fromisoformat(d) for d in days]))
        for name, days in sorted(by_write.items())
    ]
    return reduce(DataFrame.union, parts, spark.createDataFrame([], schema)).select("neighbourhood_id", "date", "score", "run")


def run_from_dumps(
    spark: SparkSession, dump_dir: str, run_date: datetime.date | str | None = None, out_dir: str | None = None
) -> DataFrame:
    """``run_analysis`` from text dumps of the two databases. Returns the rows
    added to the score log under the database's own column names."""
    out_dir = out_dir or tables.job_dir(spark, "dumps")
    rows = run_analysis(spark, import_dumps(spark, dump_dir, os.path.join(out_dir, "imported")), run_date, out_dir)
    return rows.select(F.col("neighbourhood_id").alias("NeighbourhoodId"), F.col("score").alias("Score"), F.col("date").cast("timestamp_ntz").alias("Date"))
