"""Ordered per-group sequences that stay balanced under skew.

Many questions here are about a user's reports in time order: the
neighbouring reports of each report, runs of reports in one area, the
greatest time seen so far. ``Window.partitionBy(user)`` would put every
report of a user into one task, and one phone (or the null user, which
counts as one user) may send a large share of all rows.

``Sequence`` first counts the rows of every group, with map-side
combining, so only one small row per group is shuffled. A group with more
than ``rows_per_block`` rows is *heavy*: its rows are cut into contiguous
blocks of about as many rows each, at approximate percentiles of the first
order column (time), so a stray time far from all others moves no border.
Other groups form one block each. The block number is computed before the
only shuffle of the rows, the one that clusters them by (block, group) for
the window functions.

Window functions then run inside each block. For heavy groups, the only
values that cross a block border are those of the first and last rows of
each block, which a small per-block summary carries to the neighbouring
blocks. The summary is joined back on (block, group), which matches the
partitioning of the block data, so the big side is not shuffled again.
When no group is heavy, that step is skipped.

Rows that repeat an id (export overlaps) have identical sort keys, land in
the same block next to each other, and are dropped there without a
separate dedupe shuffle.

Rows with a null first order value come first and are cut the same way by
the second order column, if it is a number. Rows sharing one value of the
first order column are never split; one phone sends few at one moment.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from exposcore.functions.times import microseconds_between

BLK = "_blk"
GK = "_gk"
RN = "_rn"
CNT = "_cnt"
POS = "_pos"

# Rows per block of a heavy group (settable with exposcore.sequence.rowsPerBlock).
ROWS_PER_BLOCK = 2_000_000
# Heavy groups are broadcast to the rows only up to this many; beyond it
# they are joined by a shuffle.
HEAVY_BROADCAST_LIMIT = 1_000_000


def _order_exprs(order: list[str]) -> list[Column]:
    # Ascending, nulls first: null timestamps sort before all others.
    return [F.col(c).asc_nulls_first() for c in order]


def _position(df: DataFrame, col: str) -> Column:
    """A double that never decreases along ``col``'s order (no time zone involved)."""
    dtype = df.schema[col].dataType
    if isinstance(dtype, T.TimestampNTZType):
        return microseconds_between("TIMESTAMP_NTZ'1970-01-01 00:00:00'", f"`{col}`").cast("double")
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(F.col(col)).cast("double")
    if isinstance(dtype, T.DateType):
        return F.datediff(F.col(col), F.lit("1970-01-01").cast("date")).cast("double")
    return F.col(col).cast("double")


def _tie_position(df: DataFrame, order: list[str]) -> Column:
    """Position along the second order column, null if that is no number."""
    if len(order) > 1 and isinstance(df.schema[order[1]].dataType, T.NumericType):
        return F.col(order[1]).cast("double")
    return F.lit(None).cast("double")


def _borders(value: Column, n_blocks: int) -> Column:
    """Values that cut a group into ``n_blocks`` parts of about equal size; none for a group without values."""
    shares = [k / n_blocks for k in range(1, n_blocks)]
    return F.coalesce(F.array_distinct(F.percentile_approx(value, shares, max(10_000, 20 * n_blocks))), F.array().cast("array<double>"))


def _borders_below(borders: str, value: str) -> Column:
    return F.size(F.filter(F.col(borders), lambda border: border < F.col(value)))


class Sequence:
    """Rows of each group of ``keys`` in the total order ``order``.

    ``order`` must end in a column that is unique within a group (the row
    id), so the order is total and deterministic. When ``dedupe_on`` is
    given, rows repeating that column's value are kept once.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: list[str],
        order: list[str],
        dedupe_on: str | None = None,
        rows_per_block: int | None = None,
    ):
        self.keys = list(keys)
        self.order = list(order)
        spark = df.sparkSession
        if rows_per_block is None:
            rows_per_block = int(spark.conf.get("exposcore.sequence.rowsPerBlock", str(ROWS_PER_BLOCK)))
        base = df.withColumn(GK, F.struct(*[F.col(k) for k in self.keys]))
        heavy = base.groupBy(GK).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > rows_per_block)
        n_heavy, most = heavy.agg(F.count(F.lit(1)), F.max("_n")).first()
        self.single_block = n_heavy == 0
        if self.single_block:
            blocked = base.withColumn(BLK, F.lit(0).cast("long"))
        else:
            few = n_heavy <= HEAVY_BROADCAST_LIMIT
            placed = base.withColumn("_p", _position(df, self.order[0])).withColumn("_q", _tie_position(df, self.order))
            n_blocks = -(-most // rows_per_block)
            heavy = heavy.select(GK)
            borders = placed.join(F.broadcast(heavy) if few else heavy, GK, "left_semi").groupBy(GK).agg(
                _borders(F.col("_p"), n_blocks).alias("_times"),
                _borders(F.when(F.col("_p").isNull(), F.col("_q")), n_blocks).alias("_ties"),
            )
            side = F.broadcast(borders) if few and n_heavy * n_blocks <= HEAVY_BROADCAST_LIMIT else borders
            blocked = placed.join(side, GK, "left").withColumn(
                BLK,
                F.when(F.col("_times").isNull(), F.lit(0))
                .when(F.col("_p").isNull(), _borders_below("_ties", "_q") - F.lit(n_blocks))
                .otherwise(_borders_below("_times", "_p"))
                .cast("long"),
            ).drop("_times", "_ties", "_p", "_q")
        if self.single_block:
            # Partitioning on the plain keys lets later groupings by (keys, ...)
            # reuse it without another exchange.
            parts = [F.col(k) for k in self.keys]
        else:
            parts = [F.col(BLK), F.col(GK)]
        self.w = Window.partitionBy(*parts).orderBy(*_order_exprs(self.order))
        self.w_all = Window.partitionBy(*parts)
        self.w_blocks = Window.partitionBy(GK).orderBy(BLK)
        if dedupe_on is not None:
            blocked = (
                blocked.withColumn("_prev_dup", F.lag(dedupe_on, 1).over(self.w))
                .filter(F.coalesce(F.col("_prev_dup") != F.col(dedupe_on), F.lit(True)))
                .drop("_prev_dup")
            )
        self.df = blocked

    def _summary_join(self, local: DataFrame, summary: DataFrame) -> DataFrame:
        return local.join(summary, [BLK, GK], "left")

    def with_neighbours(self, cols: list[str], depth: int = 2) -> "Sequence":
        """Add ``prev{k}_<c>`` and ``next{k}_<c>`` (k = 1..depth, depth <= 2)
        for each column, and ``_pos``, the 1-based position in the group."""
        if depth not in (1, 2):
            raise ValueError("depth must be 1 or 2")
        w, w_all, wb = self.w, self.w_all, self.w_blocks
        loc = self.df.select(
            "*",
            F.row_number().over(w).alias(RN),
            F.count(F.lit(1)).over(w_all).alias(CNT),
            *[F.lag(c, k).over(w).alias(f"_lag{k}_{c}") for c in cols for k in range(1, depth + 1)],
            *[F.lead(c, k).over(w).alias(f"_lead{k}_{c}") for c in cols for k in range(1, depth + 1)],
        )
        heads = [F.max(F.when(F.col(RN) == k, F.col(c))).alias(f"_h{k}_{c}") for c in cols for k in range(1, depth + 1)]
        tails = [
            F.max(F.when(F.col(RN) == F.col(CNT) - (k - 1), F.col(c))).alias(f"_t{k}_{c}")
            for c in cols
            for k in range(1, depth + 1)
        ]
        summ = loc.groupBy(BLK, GK).agg(F.max(CNT).alias("_bcnt"), *heads, *tails)
        halo_cols = [
            F.coalesce(
                F.sum("_bcnt").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ).alias("_offset")
        ]
        for c in cols:
            halo_cols.append(F.lag(f"_t1_{c}", 1).over(wb).alias(f"_p1_{c}"))
            halo_cols.append(F.lead(f"_h1_{c}", 1).over(wb).alias(f"_n1_{c}"))
            if depth == 2:
                halo_cols.append(
                    F.when(F.lag("_bcnt", 1).over(wb) >= 2, F.lag(f"_t2_{c}", 1).over(wb))
                    .otherwise(F.lag(f"_t1_{c}", 2).over(wb))
                    .alias(f"_p2_{c}")
                )
                halo_cols.append(
                    F.when(F.lead("_bcnt", 1).over(wb) >= 2, F.lead(f"_h2_{c}", 1).over(wb))
                    .otherwise(F.lead(f"_h1_{c}", 2).over(wb))
                    .alias(f"_n2_{c}")
                )
        rn, cnt = F.col(RN), F.col(CNT)
        if self.single_block:
            # Every group is one block: the window values are final.
            out = []
            for c in cols:
                out.append(F.col(f"_lag1_{c}").alias(f"prev1_{c}"))
                out.append(F.col(f"_lead1_{c}").alias(f"next1_{c}"))
                if depth == 2:
                    out.append(F.col(f"_lag2_{c}").alias(f"prev2_{c}"))
                    out.append(F.col(f"_lead2_{c}").alias(f"next2_{c}"))
            keep = [c for c in self.df.columns if c != POS]
            self.df = loc.select(*keep, rn.cast("long").alias(POS), *out)
            return self
        halo = summ.select(BLK, GK, *halo_cols)
        j = self._summary_join(loc, halo)
        out = []
        for c in cols:
            out.append(F.when(rn == 1, F.col(f"_p1_{c}")).otherwise(F.col(f"_lag1_{c}")).alias(f"prev1_{c}"))
            out.append(F.when(rn == cnt, F.col(f"_n1_{c}")).otherwise(F.col(f"_lead1_{c}")).alias(f"next1_{c}"))
            if depth == 2:
                out.append(
                    F.when(rn == 1, F.col(f"_p2_{c}"))
                    .when(rn == 2, F.col(f"_p1_{c}"))
                    .otherwise(F.col(f"_lag2_{c}"))
                    .alias(f"prev2_{c}")
                )
                out.append(
                    F.when(rn == cnt, F.col(f"_n2_{c}"))
                    .when(rn == cnt - 1, F.col(f"_n1_{c}"))
                    .otherwise(F.col(f"_lead2_{c}"))
                    .alias(f"next2_{c}")
                )
        keep = [c for c in self.df.columns if c != POS]
        self.df = j.select(*keep, (F.col("_offset") + rn).alias(POS), *out)
        return self

    def with_running(self, name: str, value: Column, how: str = "sum", include_current: bool = True) -> "Sequence":
        """Add ``name``, a running ``sum`` or ``max`` of ``value`` over the
        group's order, up to and including the current row, or strictly
        before it when ``include_current`` is false."""
        agg = {"sum": F.sum, "max": F.max}[how]
        w = self.w
        frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow if include_current else -1)
        loc = self.df.withColumn("_v", value).withColumn("_local", agg("_v").over(frame))
        if self.single_block:
            local = F.coalesce(F.col("_local"), F.lit(0)) if how == "sum" else F.col("_local")
            self.df = loc.withColumn(name, local).drop("_v", "_local")
            return self
        summ = loc.groupBy(BLK, GK).agg(agg("_v").alias("_btotal"))
        before = summ.select(
            BLK, GK, agg("_btotal").over(self.w_blocks.rowsBetween(Window.unboundedPreceding, -1)).alias("_before")
        )
        j = self._summary_join(loc, before)
        if how == "sum":
            combined = F.coalesce(F.col("_before"), F.lit(0)) + F.coalesce(F.col("_local"), F.lit(0))
        else:
            combined = F.greatest(F.col("_before"), F.col("_local"))
        self.df = j.withColumn(name, combined).drop("_v", "_local", "_before")
        return self

    def result(self) -> DataFrame:
        """The rows with the added columns and without the helper columns."""
        helpers = [c for c in self.df.columns if c.startswith("_") and c != POS]
        return self.df.drop(*helpers)


def sequence(df: DataFrame, keys: list[str], order: list[str], dedupe_on: str | None = None) -> Sequence:
    return Sequence(df, keys, order, dedupe_on)


def same(a: Column, b: Column) -> Column:
    """SQL equality where a null on either side is false, not null."""
    return F.coalesce(a == b, F.lit(False))


def any_of(*conds: Column) -> Column:
    return reduce(lambda x, y: x | y, conds)
