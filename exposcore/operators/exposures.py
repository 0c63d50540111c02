"""Who was exposed to whom, directly or through others.

A person who meets an infectious one becomes infectious only ``DELAY`` later.
So whoever is exposed within a span of that length was exposed by people
infected before the span began. Time is therefore cut into such spans and
each is worked off once, in order, however long the chains of infection are.

Within a span nobody is paired with everybody else in the same place. The
first moment of exposure follows from running maxima along each place's time
line, which ``Sequence`` splits for busy places. The sources are looked up at
the end, each for that moment alone: infectious presences are cut into
aligned stretches of 1, 2, 4, 8, ... microseconds, of which only the smallest
user id is kept.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposcore.functions.times import microseconds_between
from exposcore.operators.sequences import Sequence
from exposcore.sources import tables

AREA = "neighbourhood_id"
#: Microseconds from exposure until a person is infectious: 48 hours.
DELAY = 48 * 3600 * 1_000_000
EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
#: Lengths of aligned stretches, as powers of two, that cover a whole span.
LEVELS = DELAY.bit_length()


def _presences(stays: DataFrame) -> DataFrame:
    """Stays as microseconds from ``since`` to ``until``, both included, cut where a span ends."""
    rows = stays.select("user_id", AREA, microseconds_between(EPOCH, "start_ts").alias("s"), microseconds_between(EPOCH, "end_ts").alias("e"))
    first, last = (F.floor(F.col(c) / F.lit(DELAY)).cast("long") for c in "se")
    rows = rows.withColumn("span", F.explode(F.sequence(first, last)))
    begins = F.col("span") * DELAY
    return rows.select("span", "user_id", AREA, F.greatest("s", begins).alias("since"), F.least("e", begins + (DELAY - 1)).alias("until"))


def _stretches(since: Column, until: Column) -> Column:
    """The fewest aligned stretches, as (level, number), that make up a presence within its span."""
    low, high = F.pmod(since, F.lit(DELAY)), F.pmod(until, F.lit(DELAY)) + 1
    pieces = []
    for level in range(LEVELS + 1):
        size = 1 << level
        first, end = F.floor((low + (size - 1)) / size).cast("long"), F.floor(high / size).cast("long")
        piece = lambda number: F.struct(F.lit(level).alias("level"), number.alias("number"))
        pieces += [F.when((first < end) & (first % 2 == 1), piece(first)), F.when((first < end) & (end % 2 == 1), piece(end - 1))]
    return F.array_compact(F.array(*pieces))


def _first_moments(healthy: DataFrame, infectious: DataFrame) -> DataFrame:
    """``user_id``, area and ``at``: the first moment of every presence at which someone infectious is there too."""
    events = infectious.select(AREA, F.col("since").alias("t"), F.lit(0).alias("kind"), F.lit(None).cast("long").alias("user_id"), "until")
    events = events.unionByName(healthy.select(AREA, F.col("since").alias("t"), F.lit(1).alias("kind"), "user_id", "until"))
    seen = Sequence(events, [AREA], ["t", "kind"]).with_running("reach", F.when(F.col("kind") == 0, F.col("until")), "max").result()
    # The same time line backwards: the next infectious person to arrive.
    back = seen.withColumn("back", -F.col("t"))
    back = Sequence(back, [AREA], ["back", "kind"]).with_running("arrival", F.when(F.col("kind") == 0, F.col("back")), "max").result()
    at = F.when(F.col("reach") >= F.col("t"), F.col("t")).when(-F.col("arrival") <= F.col("until"), -F.col("arrival"))
    return back.filter("kind = 1").select("user_id", AREA, at.alias("at")).filter("at is not null")


def _with_source(exposed: DataFrame, infectious: DataFrame) -> DataFrame:
    """Add ``source_id``, the smallest id of the infectious people there at the moment of exposure."""
    held = infectious.select("span", AREA, "user_id", F.explode(_stretches(F.col("since"), F.col("until"))).alias("piece"))
    held = held.groupBy("span", AREA, "piece.level", "piece.number").agg(F.min("user_id").alias("source_id"))
    offset = F.pmod(F.col("at"), F.lit(DELAY))
    pieces = F.array(*[F.struct(F.lit(k).alias("level"), F.floor(offset / (1 << k)).cast("long").alias("number")) for k in range(LEVELS + 1)])
    span = F.floor(F.col("at") / F.lit(DELAY)).cast("long").alias("span")
    wanted = exposed.select("*", span, F.explode(pieces).alias("piece")).select(*exposed.columns, "span", "piece.*")
    return wanted.join(held, ["span", AREA, "level", "number"]).groupBy("user_id", "at", AREA).agg(F.min("source_id").alias("source_id"))


def exposures(stays: DataFrame, cases: DataFrame) -> DataFrame:
    """Everyone exposed to the people in ``cases`` (``user_id``), who are infectious at all times.

    ``stays`` has ``user_id``, ``neighbourhood_id``, ``start_ts`` and
    ``end_ts``; rows with a null in any of them take no part. Returns
    ``user_id``, ``exposed_at``, the area where it happened (the smaller id of
    two) and ``source_id``. Cases are never exposed themselves."""
    spark = stays.sparkSession
    folder = tables.job_dir(spark, "exposures")
    present, found = os.path.join(folder, "presences"), os.path.join(folder, "found")
    rows = _presences(stays.dropna(subset=["user_id", AREA, "start_ts", "end_ts"]))
    # Ranges keep a span's files few, and split the busy ones by time.
    rows.repartitionByRange("span", "since", "user_id").write.partitionBy("span").parquet(present)
    rows = spark.read.schema(rows.schema).parquet(present)
    known = tables.materialize(cases.select(F.col("user_id").cast("long")).dropna().distinct().withColumn("infectious_from", F.lit(None).cast("long")))
    schema = f"user_id long, at long, {AREA} long"
    done: list[str] = []

    def exposed() -> DataFrame:
        return spark.read.schema(schema).parquet(*done) if done else spark.createDataFrame([], schema)

    def with_infectious(presences: DataFrame) -> DataFrame:
        ill = known.unionByName(exposed().select("user_id", (F.col("at") + DELAY).alias("infectious_from")))
        return presences.join(ill.withColumn("ill", F.lit(True)), "user_id", "left").withColumn("since", F.when(F.col("ill"), F.greatest("since", "infectious_from")).otherwise(F.col("since"))).filter("since <= until")

    for (span,) in sorted(rows.select("span").distinct().collect()):
        here = tables.materialize(with_infectious(rows.filter(F.col("span") == span)))
        moments = _first_moments(here.filter("ill is null"), here.filter("ill"))
        first = moments.groupBy("user_id").agg(F.min(F.struct("at", AREA)).alias("first"))
        path = os.path.join(found, str(len(done)))
        first.select("user_id", "first.*").write.parquet(path)
        done.append(path)
    result = _with_source(exposed(), with_infectious(rows).filter("ill"))
    moment = F.expr(f"{EPOCH} + (at div 1000000) * interval '1' second + (at % 1000000) * interval '0.000001' second")
    return result.select("user_id", moment.alias("exposed_at"), AREA, "source_id")
