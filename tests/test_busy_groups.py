"""Groups with many rows are cut into blocks of bounded size."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from exposcore.operators.sequences import BLK, Sequence


def test_stray_and_missing_times_do_not_fill_one_block(spark):
    second = "TIMESTAMP_NTZ'2026-03-02 00:00:00' + make_dt_interval(0, 0, 0, id)"
    rows = spark.range(1, 30_001).selectExpr(
        "id", "if(id % 500 = 0, 2L, null) AS user_id", "id % 7 AS area",
        f"CASE WHEN id = 77 THEN TIMESTAMP_NTZ'1970-01-01 00:00:00' WHEN id % 3 = 0 THEN null ELSE {second} END AS ts",
    )
    busy = Sequence(rows, ["user_id"], ["ts", "id"], dedupe_on="id", rows_per_block=1000)
    assert busy.df.groupBy("user_id", BLK).count().agg(F.max("count")).first()[0] <= 2000
    got = busy.with_neighbours(["id", "area"]).df
    w = Window.partitionBy("user_id").orderBy(F.col("ts").asc_nulls_first(), "id")
    want = rows.select("id", F.row_number().over(w).cast("long"), *[f(c, k).over(w) for c in ("id", "area") for k in (1, 2) for f in (F.lag, F.lead)])
    got = got.select("id", "_pos", *[f"{side}{k}_{c}" for c in ("id", "area") for k in (1, 2) for side in ("prev", "next")])
    assert got.count() == 30_000 and got.exceptAll(want).count() == 0
