"""Near-duplicate embeddings by spherical-cap filters.

Filters are random directions, each a sum of one code word per block of
dimensions. This structure lets every vector list the filters within its cap
without trying them all. Vectors that share a filter are compared exactly.
Two close vectors share one in a single code with some probability only, which
falls as the table grows, so there are as many independent codes as it takes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposcore.llm.components import components
from exposcore.sources.tables import materialize, table_path

SIMILARITY = 0.95
#: Share of the pairs just at that similarity that meet in a filter; closer ones do so more often.
RECALL = 0.999
BLOCKS = 2
#: Caps of one code that a random vector lies in on average.
CAPS = 2
#: Vectors that share a filter on average; the number of filters follows from it.
SHARING = 250
#: Random pairs that show how often a code lets close vectors meet.
TRIALS = 2000
#: Vectors decoded at once.
SLICE = 256
#: Vectors compared at once; a filter with more is cut into chunks that meet in pairs.
CHUNK = 2000


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class Caps:
    """Random product codes for vectors of one dimension, each turned at random.

    Any pair of vectors has the same chance to meet in a code, whatever the
    data, and independently of the other codes. Trials measure that chance."""

    def __init__(self, dimension: int, vectors: int, seed: int = 8):
        rng = np.random.default_rng(seed)
        angles = np.linspace(0, np.pi, 100_001)
        inside = np.cumsum(np.sin(angles) ** max(dimension - 2, 0))
        inside /= inside[-1]
        # Narrower caps than the similarity itself would keep close vectors apart.
        share = min(0.5, max(SHARING / vectors, np.interp(np.arccos(SIMILARITY), angles, inside)))
        self.least = np.cos(np.interp(share, inside, angles))
        self.places = np.array_split(np.arange(dimension), max(1, min(BLOCKS, dimension // 4)))
        self.words = math.ceil((CAPS / share) ** (1 / len(self.places)))
        self.codes: list[list[np.ndarray]] = []
        one = _units(rng.normal(size=(TRIALS, dimension)))
        away = rng.normal(size=one.shape)
        away -= (away * one).sum(axis=1, keepdims=True) * one
        away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-9)
        other = _units(SIMILARITY * one + (1 - SIMILARITY**2) ** 0.5 * away)
        missed = 1.0
        while missed > 1 - RECALL:
            self.codes.append(self._code(dimension, rng))
            (i, a), (j, b) = (self._decode(v, self.codes[-1]) for v in (one, other))
            met = np.intersect1d(i + TRIALS * a, j + TRIALS * b) % TRIALS
            missed *= 1 - len(np.unique(met)) / TRIALS

    def _code(self, dimension: int, rng: np.random.Generator) -> list[np.ndarray]:
        turn = np.linalg.qr(rng.normal(size=(dimension, dimension)))[0]
        words = [_units(rng.normal(size=(self.words, len(p)))) / len(self.places) ** 0.5 for p in self.places]
        return [turn[:, p] @ w.T for p, w in zip(self.places, words)]

    def _decode(self, units: np.ndarray, code: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Goes block by block and drops beginnings that the best remaining
        code words could not lift over the border."""
        scores = [units @ words for words in code]
        rows, numbers, sums = np.arange(len(units)), np.zeros(len(units), np.int64), np.zeros(len(units))
        for k, s in enumerate(scores):
            rest = sum((later.max(axis=1) for later in scores[k + 1 :]), np.zeros(len(units)))
            both = sums[:, None] + s[rows]
            i, j = np.nonzero(both + rest[rows, None] >= self.least)
            rows, numbers, sums = rows[i], numbers[i] * self.words + j, both[i, j]
        return rows, numbers

    def decode(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of unit vectors and numbers of the filters whose caps hold them, as pairs."""
        rows, numbers = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for at in range(0, len(units), SLICE):
            for c, code in enumerate(self.codes):
                row, number = self._decode(units[at : at + SLICE], code)
                rows.append(row + at)
                numbers.append(number + c * self.words ** len(self.places))
        return np.concatenate(rows), np.concatenate(numbers)


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Unit vectors of a column whose vectors have one length."""
    return _units(vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1))


def _compare(units: np.ndarray, chunk: np.ndarray, cross: bool, filters: list[np.ndarray], here: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among vectors that share filter ``here``, and those of them to
    count here because the pair shares no filter with a smaller number."""
    near = units @ units.T >= SIMILARITY
    np.fill_diagonal(near, False)
    if cross:
        near &= chunk[:, None] != chunk
    linked = np.flatnonzero(near.any(axis=1))
    lower = [filters[i][filters[i] < here] for i in linked]
    known = np.unique(np.concatenate([*lower, np.zeros(0, np.int64)]))
    member = np.zeros((len(linked), len(known)), np.float32)
    for row, f in enumerate(lower):
        member[row, np.searchsorted(known, f)] = 1
    counted = near.copy()
    counted[np.ix_(linked, linked)] &= member @ member.T == 0
    return near, counted


def _roots(near: np.ndarray) -> np.ndarray:
    """Smallest position in each connected part."""
    roots = np.arange(len(near))
    while True:
        lowest = np.minimum(roots, np.where(near, roots, len(near)).min(axis=1, initial=len(near)))
        lowest = lowest[lowest]
        if (lowest == roots).all():
            return roots
        roots = lowest


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec``, ``n_links`` and ``component`` of every row.

    Equal vectors are compared once and count as often as they occur. Vectors
    that are null, zero or hold a null or a value that is not finite link with
    nothing, and vectors of different lengths never meet. Rows without an id
    count as links of others but get no component. An empty table gives an
    empty result.
    """
    rows = vectors.select(F.col(f"`{id_col}`").cast("long").alias("vec"), F.col(f"`{vector_col}`").cast("array<double>").alias("v"))
    good = F.coalesce(F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("v", F.when(good, F.transform("v", lambda x: x + 0.0)))
    classes = materialize(rows.filter("v is not null").groupBy("v").agg(F.min("vec").alias("first"), F.count("*").alias("copies")).filter("first is not null"))
    sizes = {r["d"]: r["n"] for r in classes.groupBy(F.size("v").alias("d")).agg(F.count("*").alias("n")).collect()}
    caps = vectors.sparkSession.sparkContext.broadcast({d: Caps(d, n) for d, n in sizes.items()})

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("v")
            sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
            rows, numbers = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for d in np.unique(sizes):
                at = np.flatnonzero(sizes == d)
                row, number = caps.value[d].decode(_matrix(vectors.take(pa.array(at))))
                rows.append(at[row])
                numbers.append(number)
            row, number = np.concatenate(rows), np.concatenate(numbers)
            ends = np.cumsum(np.bincount(row, minlength=len(sizes)))
            found = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(number[np.argsort(row, kind="stable")]))
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, "filters"])

    listed = materialize(classes.mapInArrow(decode, "v array<double>, first long, copies long, filters array<long>"))
    met = listed.select(F.size("v").alias("d"), F.explode("filters").alias("filter"), "*")
    crowded = materialize(met.groupBy("d", "filter").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks")).filter("chunks > 1"))
    met = met.join(crowded, ["d", "filter"], "left").withColumn("chunks", F.coalesce("chunks", F.lit(1)))
    met = met.withColumn("chunk", F.pmod(F.xxhash64("first"), "chunks").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    cell = [F.col("d"), F.col("filter"), F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high")]

    def compare(key: tuple, group: pa.Table) -> pa.Table:
        _, here, low, high = (k.as_py() for k in key)
        units = _matrix(group.column("v").combine_chunks())
        first, copies = group.column("first").to_numpy(), group.column("copies").to_numpy()
        filters = [np.array(f) for f in group.column("filters").to_pylist()]
        near, counted = _compare(units, group.column("chunk").to_numpy(), low != high, filters, here)
        linked = near.any(axis=1)
        return pa.table({"first": first[linked], "links": (counted @ copies)[linked], "root": first[_roots(near)][linked]})

    links = met.select(*cell, "first", "copies", "v", "filters", "chunk").groupBy("d", "filter", "low", "high").applyInArrow(compare, "first long, links long, root long")
    links = materialize(links)
    counts = links.groupBy("first").agg(F.sum("links").alias("links"))
    found = components(links.select(F.col("first").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "first")
    summary = classes.join(counts, "first", "left").join(found, "first", "left")
    summary = summary.select("v", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "first").alias("component"))
    return rows.join(summary, "v", "left").select("vec", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.when(F.col("vec").isNotNull(), F.coalesce("component", "vec")).alias("component"))


def group_embeddings(spark: SparkSession, src_dir: str) -> DataFrame:
    """Links and group of every row of the ``embeddings`` table, and whether it is the one to keep."""
    rows = similar_vectors(spark.read.parquet(table_path(src_dir, "embeddings")))
    return rows.select(F.col("vec").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("vec") == F.col("component")).alias("kept"))
