"""Keeping results current while reports arrive.

Reports arrive as Parquet files in a landing folder, in arrival (id)
order; some are hours or days late. Every job here reads that folder as
a stream with the declared schema and handles each micro-batch in
``foreachBatch``:

1. the batch's rows are appended to a *store* partitioned by a key that
   bounds what a late row can change (its calendar date, or a bucket of
   users);
2. the store partitions the batch touched are read back and the result for
   those partitions (for stays and daily scores: for the users of the batch) is
   recomputed with the batch operators of this library;
3. those result partitions are replaced (dynamic partition overwrite).

A replayed batch (after a stop between writing and committing) appends
rows the store already holds; every recomputation reads the store with
ids deduplicated, so replays change nothing. Progress is kept in the
query's checkpoint folder, so a restarted job resumes where it stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exposcore.operators import scores as sc
from exposcore.operators import stays as st
from exposcore.plans.ingest import CLEAN_REPORTS, split_reports
from exposcore.sources import schemas, tables
from exposcore.sources.tables import materialize
from exposcore.functions.times import hour_of

AREA = "neighbourhood_id"
# Buckets of users for the stores keyed by user.
USER_BUCKETS = 64
# Files a micro-batch takes at most. Every batch rewrites the days or buckets it
# touches, so a folder of many small files must not make as many batches.
FILES_PER_BATCH = 1000


def report_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    return spark.readStream.schema(schemas.REPORTS).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)


def user_bucket(col: str = "user_id", buckets: int = USER_BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _values(df: DataFrame, col: str) -> list:
    """Distinct values of a partition column in one batch (a handful of days or buckets)."""
    return [r[0] for r in df.select(col).distinct().collect()]


def _store(key: T.StructField) -> T.StructType:
    """What the jobs read of a stored report, and the key its store is partitioned by."""
    return T.StructType([schemas.REPORTS[c] for c in ("id", "user_id", AREA, "ts")] + [key])


class ReportStreamJob:
    """Base of the stream jobs: store layout, checkpointing and the run loop."""

    name = "reports"
    store_key = "date"
    store_schema = _store(T.StructField("date", T.DateType()))

    def __init__(self, spark: SparkSession, source_dir: str, out_dir: str, files_per_trigger: int = FILES_PER_BATCH):
        self.spark = spark
        self.source_dir = source_dir
        self.out_dir = out_dir
        self.files_per_trigger = files_per_trigger
        self.checkpoint = os.path.join(out_dir, "_checkpoint", self.name)
        self.store = os.path.join(out_dir, "store")

    def run(self) -> None:
        """Process every file that has arrived, then stop."""
        query = (
            report_stream(self.spark, self.source_dir, self.files_per_trigger)
            .writeStream.foreachBatch(self._handle)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.to_store(batch).select(*self.store_schema.fieldNames()).persist()
        try:
            keys = _values(rows, self.store_key)
            if not keys:
                return
            tables.append_partitioned(rows, self.store, [self.store_key])
            stored = self.spark.read.schema(self.store_schema).parquet(self.store)
            self.update(stored.filter(F.col(self.store_key).isin(keys)), keys, rows)
        finally:
            rows.unpersist()

    def to_store(self, batch: DataFrame) -> DataFrame:
        return batch.filter(F.col("ts").isNotNull()).withColumn("date", F.to_date("ts"))

    def update(self, stored: DataFrame, keys: list, batch: DataFrame) -> None:
        """Recompute the results of the store partitions ``keys``; ``batch``
        holds the rows that just arrived."""
        raise NotImplementedError


class IngestReportsStream(ReportStreamJob):
    """Clean, date-partitioned reports; each id once, even across batches and
    restarts; rows without user or time quarantined with a reason."""

    name = "ingest"

    def __init__(self, spark, source_dir, out_dir, files_per_trigger=FILES_PER_BATCH):
        super().__init__(spark, source_dir, out_dir, files_per_trigger)
        self.clean_dir = os.path.join(out_dir, "reports")
        self.quarantine_dir = os.path.join(out_dir, "reports_quarantine")

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["id"]).persist()
        try:
            clean, quarantine = split_reports(rows)
            dates = _values(clean, "date")
            if dates:
                if _exists(self.spark, self.clean_dir):
                    # Repeats can only sit in the partitions of their own date.
                    # They may be most of the table, so they are not broadcast.
                    seen = self.spark.read.schema(CLEAN_REPORTS).parquet(self.clean_dir).filter(F.col("date").isin(dates))
                    clean = clean.hint("merge").join(seen.select("date", "id"), ["date", "id"], "left_anti")
                tables.append_partitioned(clean, self.clean_dir, ["date"])
            if not quarantine.isEmpty():
                if _exists(self.spark, self.quarantine_dir):
                    seen_q = self.spark.read.parquet(self.quarantine_dir).select("id")
                    quarantine = quarantine.hint("merge").join(seen_q, "id", "left_anti")
                quarantine.write.mode("append").parquet(self.quarantine_dir)
        finally:
            rows.unpersist()

    def result(self) -> DataFrame:
        return self.spark.read.schema(CLEAN_REPORTS).parquet(self.clean_dir).select(*CLEAN_REPORTS.fieldNames())


DAY_TOTALS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField(AREA, T.LongType()),
        T.StructField("total_h", T.LongType()),
        T.StructField("date", T.DateType()),
    ]
)


class DailyScoresStream(ReportStreamJob):
    """Documented daily scores per area, each changed day's log partition replaced.

    Stays end at midnight, so a late report changes one user's stays of one
    day. What the stays of each user weigh per day and area is kept in a
    table; a batch recomputes it for the users and days it brings reports of,
    and adds the day's scores up from there."""

    name = "daily-scores"

    def __init__(self, spark, source_dir, out_dir, registry: DataFrame, files_per_trigger=FILES_PER_BATCH):
        super().__init__(spark, source_dir, out_dir, files_per_trigger)
        self.registry = registry
        self.totals_dir = os.path.join(out_dir, "user_day_totals")
        self.log_dir = os.path.join(out_dir, "daily_score_log")

    def update(self, stored: DataFrame, keys: list, batch: DataFrame) -> None:
        # A touched day can lose all its stays (a late report splits them);
        # a row without an area marks each day, so its partition is still replaced.
        days = self.spark.createDataFrame([(d,) for d in keys], "date date")
        theirs, kept = self.changed(stored, keys, batch)
        fresh = sc.per_stay_totals(st.stays(theirs, daily=True), ["user_id", AREA, "date"])
        for rows in (kept, days):
            fresh = fresh.unionByName(rows, allowMissingColumns=True)
        # Read before replacing: the old partitions are rewritten below.
        fresh = materialize(fresh.select(*DAY_TOTALS.fieldNames()))
        tables.overwrite_partitions(fresh, self.totals_dir, ["date"])
        totals = fresh.filter(F.col(AREA).isNotNull()).groupBy(AREA, "date").agg(F.sum("total_h").alias("total_h"))
        scores = sc.scores_from_totals(totals, self.registry).unionByName(days, allowMissingColumns=True)
        tables.overwrite_partitions(scores.select(AREA, "score", "date"), self.log_dir, ["date"])

    def changed(self, stored: DataFrame, keys: list, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The stored reports to find stays in again, and the kept totals of all other users and days."""
        if not _exists(self.spark, self.totals_dir):
            return stored, self.spark.createDataFrame([], DAY_TOTALS)
        old = self.spark.read.schema(DAY_TOTALS).parquet(self.totals_dir).filter(F.col("date").isin(keys))
        known = F.col("date").isin(_values(old, "date"))
        who = F.struct("user_id", "date")
        # As many as users in the batch, so not one to broadcast; far fewer than the reports, so nothing is sorted to match them.
        touched = batch.select(who.alias("_u")).distinct().hint("shuffle_hash")
        # Written once: finding stays reads its rows twice.
        again = materialize(stored.filter(known).withColumn("_u", who).join(touched, "_u", "left_semi").drop("_u"))
        kept = old.filter(F.col(AREA).isNotNull()).withColumn("_u", who).join(touched, "_u", "left_anti").drop("_u")
        # Of a day without totals yet, every stored report counts.
        return stored.filter(~known).unionByName(again), kept

    def result(self) -> DataFrame:
        log = self.spark.read.schema(schemas.SCORE_LOG).parquet(self.log_dir)
        return log.filter(F.col(AREA).isNotNull()).select(AREA, "date", "score")


PRESENCE = T.StructType(
    [
        T.StructField(AREA, T.LongType()),
        T.StructField("hour_start", T.TimestampNTZType()),
        T.StructField("users", T.LongType()),
        T.StructField("reports", T.LongType()),
        T.StructField("date", T.DateType()),
    ]
)


class HourlyPresenceStream(ReportStreamJob):
    """Distinct users and reports per area and hour of report time."""

    name = "hourly-presence"

    def __init__(self, spark, source_dir, out_dir, files_per_trigger=FILES_PER_BATCH):
        super().__init__(spark, source_dir, out_dir, files_per_trigger)
        self.table = os.path.join(out_dir, "hourly_presence")

    def to_store(self, batch: DataFrame) -> DataFrame:
        located = batch.filter(F.col("user_id").isNotNull() & F.col(AREA).isNotNull())
        return super().to_store(located)

    @staticmethod
    def hourly(reports: DataFrame) -> DataFrame:
        """Users and reports per area and hour. Copies of a report agree in all
        columns, so one shuffle by area, hour and user brings together what
        must count once; counting users and ids apart would send every row twice."""
        visit = [AREA, "hour_start", "user_id"]
        rows = reports.select(AREA, hour_of("ts").alias("hour_start"), "user_id", "id").repartition(*visit).distinct()
        visits = rows.groupBy(*visit).agg(F.count(F.lit(1)).alias("n"))
        return visits.groupBy(AREA, "hour_start").agg(F.count(F.lit(1)).alias("users"), F.sum("n").alias("reports"))

    def update(self, stored: DataFrame, keys: list, batch: DataFrame) -> None:
        hourly = self.hourly(stored)
        tables.overwrite_partitions(hourly.withColumn("date", F.to_date("hour_start")), self.table, ["date"])

    def result(self) -> DataFrame:
        return self.spark.read.schema(PRESENCE).parquet(self.table).drop("date")


STAYS = T.StructType(
    [
        T.StructField("first_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField(AREA, T.LongType()),
        T.StructField("start_ts", T.TimestampNTZType()),
        T.StructField("end_ts", T.TimestampNTZType()),
        T.StructField("reports", T.LongType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)


class StaysStream(ReportStreamJob):
    """The stays table over all history. Stays of the users a batch brings
    reports from are recomputed from all their stored reports, so late
    reports that split or join stays revise them; other users' stays in the
    same buckets are kept as stored."""

    name = "stays"
    store_key = "bucket"
    store_schema = _store(T.StructField("bucket", T.IntegerType()))

    def __init__(self, spark, source_dir, out_dir, files_per_trigger=FILES_PER_BATCH):
        super().__init__(spark, source_dir, out_dir, files_per_trigger)
        self.table = os.path.join(out_dir, "stays")

    def to_store(self, batch: DataFrame) -> DataFrame:
        return batch.withColumn("bucket", user_bucket())

    def update(self, stored: DataFrame, keys: list, batch: DataFrame) -> None:
        # Only users with new reports can have changed stays: recompute theirs
        # from all their stored reports, keep everyone else's as stored.
        users = batch.select(F.struct("user_id").alias("_u")).distinct()
        theirs = stored.withColumn("_u", F.struct("user_id")).join(users, "_u", "left_semi").drop("_u", "bucket")
        fresh = st.stays(theirs).withColumn("bucket", user_bucket())
        if _exists(self.spark, self.table):
            old = self.spark.read.schema(STAYS).parquet(self.table).filter(F.col("bucket").isin(keys))
            kept = old.withColumn("_u", F.struct("user_id")).join(users, "_u", "left_anti").drop("_u")
            fresh = fresh.unionByName(kept)
        # Read before replacing: the old partitions are rewritten below.
        tables.overwrite_partitions(materialize(fresh), self.table, ["bucket"])

    def result(self) -> DataFrame:
        return self.spark.read.schema(STAYS).parquet(self.table).drop("bucket")


LATEST = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("id", T.LongType()),
        T.StructField(AREA, T.LongType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)


class LiveCountsStream(ReportStreamJob):
    """Each user's latest report (greatest ts, then id), and per area the
    number of users whose latest report is there. After every batch the
    counts are written into a new registry snapshot.

    The state is one row per user, kept in a table partitioned by user
    bucket. A batch's per-user latest rows are merged into the buckets it
    touches by taking the greater of old and new; taking a maximum twice
    changes nothing, so a replayed batch is harmless."""

    name = "live-counts"

    def __init__(self, spark, source_dir, out_dir, registry: DataFrame, files_per_trigger=FILES_PER_BATCH):
        super().__init__(spark, source_dir, out_dir, files_per_trigger)
        self.registry = registry
        self.registry_dir = os.path.join(out_dir, "neighbourhoods")
        self.latest_dir = os.path.join(out_dir, "user_latest")

    @staticmethod
    def latest(rows: DataFrame) -> DataFrame:
        m = rows.groupBy("user_id").agg(F.max(F.struct("ts", "id", AREA)).alias("m"))
        return m.select("user_id", "m.ts", "m.id", f"m.{AREA}").withColumn("bucket", user_bucket())

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.latest(batch.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull())).persist()
        try:
            buckets = _values(rows, "bucket")
            if not buckets:
                return
            merged = rows
            if _exists(self.spark, self.latest_dir):
                old = self.spark.read.schema(LATEST).parquet(self.latest_dir).filter(F.col("bucket").isin(buckets))
                merged = old.unionByName(rows)
            # Read before replacing: materialise the merged buckets first.
            merged = materialize(self.latest(merged.drop("bucket")))
            tables.overwrite_partitions(merged, self.latest_dir, ["bucket"])
            counts = self.counts()
            snapshot = (
                self.registry.drop("live_count")
                .join(counts.withColumnRenamed(AREA, "id"), "id", "left")
                .withColumn("live_count", F.coalesce(F.col("live_count"), F.lit(0)).cast("int"))
                .select(*schemas.NEIGHBOURHOODS.fieldNames())
            )
            tables.write_snapshot(snapshot, self.registry_dir)
        finally:
            rows.unpersist()

    def counts(self) -> DataFrame:
        latest = self.spark.read.schema(LATEST).parquet(self.latest_dir)
        return (
            latest.filter(F.col(AREA).isNotNull())
            .groupBy(AREA)
            .agg(F.count(F.lit(1)).alias("live_count"))
        )

    def result(self) -> DataFrame:
        return self.counts()
