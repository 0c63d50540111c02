"""Stream jobs: late reports, repeats across batches, restarts and replays."""

import datetime
import os

from pyspark.sql import functions as F

from exposcore.operators import scores as sc
from exposcore.operators import stays as st
from exposcore.sources import schemas, tables
from exposcore.streaming import reports as rs
from tests.builders import area

T0 = datetime.datetime(2024, 3, 1, 9, 0)


def _at(minutes):
    return T0 + datetime.timedelta(minutes=minutes)


# Arrival batches. The third batch holds a report of the first day that
# arrives two days late and splits a stay, and a repeat of id 2.
BATCHES = [
    [(1, None, None, 1, 10, _at(0)), (2, None, None, 1, 10, _at(15)), (3, None, None, 1, 10, _at(45)),
     (4, None, None, 2, 20, _at(0)), (5, None, None, 2, 20, _at(15)), (6, None, None, 2, 20, _at(30))],
    [(7, None, None, 1, 10, _at(60 * 24)), (8, None, None, 1, 10, _at(60 * 24 + 15)), (9, None, None, 1, 10, _at(60 * 24 + 30)),
     (10, None, None, None, 20, _at(5)), (11, None, None, 3, 20, None)],
    [(12, None, None, 1, 30, _at(30)), (2, None, None, 1, 10, _at(15)), (13, None, None, 2, 20, _at(45))],
]
REGISTRY = [area(10, ratio=0.5), area(20, ratio=0.4), area(30, ratio=0.3)]


def _land(spark, landing, batch):
    spark.createDataFrame(batch, schemas.REPORTS).coalesce(1).write.mode("append").parquet(landing)


def _all(spark):
    return spark.createDataFrame([r for b in BATCHES for r in b], schemas.REPORTS)


def test_daily_scores_stream_with_restart_and_replay(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    registry = spark.createDataFrame(REGISTRY, schemas.NEIGHBOURHOODS)
    for batch in BATCHES:
        _land(spark, landing, batch)
        rs.DailyScoresStream(spark, landing, out, registry).run()  # a fresh start each time resumes
    job = rs.DailyScoresStream(spark, landing, out, registry)
    want = sorted(map(tuple, sc.per_stay_scores(_all(spark), registry, daily=True).select("neighbourhood_id", "date", "score").collect()))
    got = sorted(map(tuple, job.result().collect()))
    assert got == want
    # The late report split user 1's first stay: only user 2's stays score on day one.
    assert (10, datetime.date(2024, 3, 1), 0.5) not in got
    job._handle(spark.createDataFrame(BATCHES[2], schemas.REPORTS), 99)
    assert sorted(map(tuple, job.result().collect())) == want


def test_day_that_loses_all_stays_is_emptied(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    registry = spark.createDataFrame(REGISTRY, schemas.NEIGHBOURHOODS)
    first = [(1, None, None, 1, 10, _at(0)), (2, None, None, 1, 10, _at(15)), (3, None, None, 1, 10, _at(45))]
    late = [(4, None, None, 1, 30, _at(30))]
    for batch in (first, late):
        _land(spark, landing, batch)
        rs.DailyScoresStream(spark, landing, out, registry).run()
    assert rs.DailyScoresStream(spark, landing, out, registry).result().count() == 0


def test_ingest_stream_keeps_each_id_once(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for batch in BATCHES:
        _land(spark, landing, batch)
        rs.IngestReportsStream(spark, landing, out).run()
    job = rs.IngestReportsStream(spark, landing, out)
    ids = [r["id"] for r in job.result().collect()]
    assert sorted(ids) == sorted(set(ids))
    assert 10 not in ids and 11 not in ids
    q = spark.read.parquet(os.path.join(out, "reports_quarantine"))
    assert {(r["id"], r["reason"]) for r in q.collect()} == {(10, "no user"), (11, "no time")}
    job._handle(spark.createDataFrame(BATCHES[2], schemas.REPORTS), 99)
    assert job.result().count() == len(ids)


def test_stays_and_live_counts_streams(spark, tmp_path):
    landing = str(tmp_path / "landing")
    registry = spark.createDataFrame(REGISTRY, schemas.NEIGHBOURHOODS)
    for batch in BATCHES:
        _land(spark, landing, batch)
    stays_job = rs.StaysStream(spark, landing, str(tmp_path / "stays"), files_per_trigger=1)
    stays_job.run()
    want = sorted(map(tuple, st.stays(_all(spark)).collect()), key=str)
    assert sorted(map(tuple, stays_job.result().select(*st.stays(_all(spark)).columns).collect()), key=str) == want
    live = rs.LiveCountsStream(spark, landing, str(tmp_path / "live"), registry, files_per_trigger=1)
    live.run()
    got = {r["neighbourhood_id"]: r["live_count"] for r in live.result().collect()}
    # Latest reports: user 1 at day two in area 10; user 2 at 09:45 in 20; user 3 has no time.
    assert got == {10: 1, 20: 1}
    snap = spark.read.parquet(live.registry_dir + "/" + sorted(os.listdir(live.registry_dir))[-1])
    assert {r["id"]: r["live_count"] for r in snap.collect()} == {10: 1, 20: 1, 30: 0}
    assert snap.filter(F.col("live_count").isNull()).count() == 0


def test_many_small_files_share_a_batch(spark, tmp_path):
    landing = str(tmp_path / "landing")
    for batch in BATCHES:
        spark.createDataFrame(batch, schemas.REPORTS).repartition(len(batch)).write.mode("append").parquet(landing)
    job = rs.StaysStream(spark, landing, str(tmp_path / "stays"))
    job.run()
    assert [f for f in os.listdir(os.path.join(job.checkpoint, "commits")) if f.isdigit()] == ["0"]
    assert sorted(map(tuple, job.result().collect()), key=str) == sorted(map(tuple, st.stays(_all(spark)).select(*job.result().columns).collect()), key=str)


def test_partitioned_writes_make_few_files(spark, tmp_path):
    rows = spark.range(400, numPartitions=20).withColumn("day", F.col("id") % 4)
    for write in (tables.append_partitioned, tables.overwrite_partitions):
        path = str(tmp_path / write.__name__)
        write(rows, path, ["day"])
        assert spark.read.parquet(path).count() == 400
        assert len(spark.read.parquet(path).inputFiles()) == 4


def test_hourly_presence_sends_each_report_once(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for batch in BATCHES:
        _land(spark, landing, batch)
        rs.HourlyPresenceStream(spark, landing, out).run()
    job = rs.HourlyPresenceStream(spark, landing, out)
    day = datetime.timedelta(days=1)
    assert sorted(map(tuple, job.result().collect())) == [(10, T0, 1, 3), (10, T0 + day, 1, 3), (20, T0, 1, 4), (30, T0, 1, 1)]
    # Two distinct counts side by side would expand every report into two rows.
    assert "Expand" not in job.hourly(_all(spark))._jdf.queryExecution().executedPlan().toString()


def test_late_report_recomputes_only_its_user_and_day(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    registry = spark.createDataFrame(REGISTRY, schemas.NEIGHBOURHOODS)
    reread = []

    class Watched(rs.DailyScoresStream):
        def changed(self, stored, keys, batch):
            theirs, kept = super().changed(stored, keys, batch)
            reread.append(sorted(r["id"] for r in theirs.select("id").distinct().collect()))
            return theirs, kept

    # Made up: user 1 sends one late report of the first day, together with reports of a new day.
    late = [(20, None, None, 1, 10, _at(50)), (21, None, None, 2, 20, _at(60 * 48))]
    for batch in (*BATCHES[:2], late):
        _land(spark, landing, batch)
        Watched(spark, landing, out, registry).run()
    assert reread[2] == [1, 2, 3, 20, 21]
    sent = spark.createDataFrame([r for b in (*BATCHES[:2], late) for r in b], schemas.REPORTS)
    want = sc.per_stay_scores(sent, registry, daily=True).select("neighbourhood_id", "date", "score")
    assert sorted(map(tuple, Watched(spark, landing, out, registry).result().collect())) == sorted(map(tuple, want.collect()))
