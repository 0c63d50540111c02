"""Stays and scores on hand-computed sequences, in both weightings."""

import datetime

from pyspark.sql import functions as F

from exposcore.operators import scores as sc
from exposcore.operators import stays as st
from exposcore.sources import schemas
from tests.builders import area, reports_from_sequences

DAY = datetime.timedelta(days=1)

SEQUENCES = {
    1: [1, 1, 1],                # shortest stay
    2: [1, 1, 1],                # same weight as user 1: collapses with it
    3: [1, 1, 1, 1, 2, 2],       # a run of two is not a stay
    4: [2, 2, 2, 4, 2, 2, 2],    # two stays pooled before damping
    5: [4, 4, None, 4, 4],       # a null area breaks the run
    6: [3, 3, 3],                # area with a null ratio
    7: [9, 9, 9],                # unregistered area
    8: ([2, 2, 2], DAY),         # elapsed time is ignored
}
REGISTRY = [area(1, ratio=0.5), area(2, ratio=0.25), area(3, ratio=None), area(4, ratio=0.3)]


def _frames(spark, sequences=SEQUENCES):
    reports = spark.createDataFrame(reports_from_sequences(sequences), schemas.REPORTS)
    registry = spark.createDataFrame(REGISTRY, schemas.NEIGHBOURHOODS)
    return reports, registry


def _by_area(df):
    return {r["neighbourhood_id"]: r["score"] for r in df.collect()}


def test_pooled_scores(spark):
    reports, registry = _frames(spark)
    assert _by_area(sc.pooled_scores(reports, registry)) == {1: 1.5, 2: 0.83, 3: None}


def test_pooled_weights(spark):
    reports, _ = _frames(spark)
    got = {(r["neighbourhood_id"], r["weight"]) for r in sc.stay_weights_table(reports).collect()}
    assert got == {(1, 1.0), (1, 2.0), (2, 2.32), (2, 1.0), (3, 1.0), (9, 1.0)}


def test_per_stay_daily_scores(spark):
    reports, registry = _frames(spark)
    got = sc.per_stay_scores(reports, registry, daily=True).filter(F.col("date") == datetime.date(2024, 1, 1))
    assert _by_area(got) == {1: 2.0, 2: 0.5, 3: None}


def test_stays_and_null_breaks(spark):
    reports, _ = _frames(spark)
    got = sorted((r["user_id"], r["neighbourhood_id"], r["reports"]) for r in st.stays(reports).collect())
    assert got == [(1, 1, 3), (2, 1, 3), (3, 1, 4), (4, 2, 3), (4, 2, 3), (6, 3, 3), (7, 9, 3), (8, 2, 3)]


def test_cap_keeps_nulls_and_limits(spark):
    many = {u: [1, 1, 1] for u in range(100, 125)}
    reports, registry = _frames(spark, many)
    assert _by_area(sc.pooled_scores(reports, registry)) == {1: 0.5}
    assert _by_area(sc.per_stay_scores(reports, registry)) == {1: 10.0}
    uncapped = sc.per_stay_scores(reports, registry, limit=None)
    assert _by_area(uncapped) == {1: 12.5}
    nulls = spark.createDataFrame([(1, None)], "neighbourhood_id long, score double")
    assert _by_area(sc.capped(nulls)) == {1: None}


def test_hot_user_split_across_blocks_matches_plain_windows(spark):
    """One user with most rows, the null user, and repeated ids: the blocked
    sequence gives the same neighbours as a single-partition window."""
    import random

    from pyspark.sql import Window

    rnd = random.Random(7)
    rows, rid = [], 1
    base = datetime.datetime(2024, 1, 1)
    for user, n in [(1, 3000), (None, 400), (2, 50), (3, 5)]:
        for k in range(n):
            ts = None if rnd.random() < 0.02 else base + datetime.timedelta(minutes=rnd.randrange(0, 20000))
            a = None if rnd.random() < 0.05 else rnd.choice([1, 1, 1, 2])
            rows.append((rid, None, None, user, a, ts))
            if rnd.random() < 0.03:
                rows.append((rid, None, None, user, a, ts))
            rid += 1
    prev = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    # Blocks of 200 rows make users 1 and null heavy, as much larger groups would be.
    spark.conf.set("exposcore.sequence.rowsPerBlock", "200")
    try:
        reports = spark.createDataFrame(rows, schemas.REPORTS).repartition(7)
        got = {r["id"]: tuple(r)[4:] for r in st.report_neighbours(reports).collect()}
        w = Window.partitionBy("user_id").orderBy(F.col("ts").asc_nulls_first(), "id")
        a = "neighbourhood_id"
        plain = reports.dropDuplicates(["id"]).select(
            "id", F.lead(a).over(w), F.lead(a, 2).over(w), F.lag(a).over(w), F.lag(a, 2).over(w),
            F.lead("ts").over(w), F.lag("ts").over(w),
        )
        want = {r[0]: tuple(r)[1:] for r in plain.collect()}
        assert got == want
        blocks = st.report_sequence(reports).df.select("_blk").distinct().count()
        assert blocks > 5
        runs = st.runs(reports).filter(F.col(a).isNotNull()).groupBy("user_id", "run_id").count()
        plain_start = F.when(
            F.lag("id").over(w).isNull() | F.col(a).isNull() | F.lag(a).over(w).isNull() | (F.col(a) != F.lag(a).over(w)), 1
        ).otherwise(0)
        p = reports.dropDuplicates(["id"]).withColumn("s", plain_start)
        p = p.withColumn("run_id", F.sum("s").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        plain_runs = p.filter(F.col(a).isNotNull()).groupBy("user_id", "run_id").count()
        def key(t):
            return tuple((x is None, x or 0) for x in t)

        assert sorted(map(tuple, runs.collect()), key=key) == sorted(map(tuple, plain_runs.collect()), key=key)

        from exposcore.operators.sequences import Sequence

        timed = reports.filter(F.col("ts").isNotNull()).select("id", "user_id", "ts")
        seq = Sequence(timed, ["user_id"], ["id"], dedupe_on="id").with_running("seen", F.col("ts"), "max", include_current=False)
        got_max = {r["id"]: r["seen"] for r in seq.result().collect()}
        by_id = Window.partitionBy("user_id").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
        plain_max = timed.dropDuplicates(["id"]).select("id", F.max("ts").over(by_id).alias("seen"))
        assert got_max == {r["id"]: r["seen"] for r in plain_max.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", prev)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_max_gap_boundary(spark):
    t0 = datetime.datetime(2024, 1, 1, 8, 0)

    def at(minutes):
        return t0 + datetime.timedelta(minutes=minutes)

    rows = [
        (1, None, None, 1, 5, at(0)), (2, None, None, 1, 5, at(30)), (3, None, None, 1, 5, at(60)),   # gaps of exactly 30
        (4, None, None, 2, 5, at(0)), (5, None, None, 2, 5, at(31)), (6, None, None, 2, 5, at(62)),   # gaps over 30
        (7, None, None, 3, 5, None), (8, None, None, 3, 5, at(0)), (9, None, None, 3, 5, at(10)),    # a report without time
    ]
    reports = spark.createDataFrame(rows, schemas.REPORTS)
    got = {(r["user_id"], r["reports"]) for r in st.stays(reports, max_gap_seconds=1800).collect()}
    assert got == {(1, 3)}
    assert {(r["user_id"], r["reports"]) for r in st.stays(reports).collect()} == {(1, 3), (2, 3), (3, 3)}
