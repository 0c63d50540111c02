"""Near-duplicate documents by Jaccard similarity of their word shingles.

An exact similarity join with adaptive multi-match prefixes. Shingles get
one global order, rare ones first. If two sets are similar enough, the first
``|x| - ceil(t|x|) + m`` shingles of each share at least ``m``. A longer
prefix costs more postings but asks for more shared shingles, so every
document picks the ``m`` with the lowest estimated cost, and a pair is
verified only if it shares as many as the lower of its two ``m``, and enough
for the rest of the sets to make up what is missing.

Equal sets are joined as one. Large groups of near copies do not meet as all
their pairs: linking rounds first compare every document with the most
typical one it meets, and afterwards only shingles that still connect
different components give pairs. Those whose parity sketches already differ
in more places than similar sets can are dropped as they meet.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exposcore.llm.components import components
from exposcore.llm.shingles import digest, shingle_set
from exposcore.llm.words import whole_text
from exposcore.sources.tables import materialize, table_path

#: Two documents are linked from this similarity on, in hundredths.
SIMILARITY = 75
#: Shared prefix shingles that a document may ask for.
MATCHES = 6
#: Cost of verifying one candidate, in postings written and read.
VERIFY_COST = 50.0
#: The frequency table has 2**TABLE_BITS counters, whatever the corpus. It only orders shingles: a coarse count costs time, never a link.
TABLE_BITS = 22
SLICES = 64
#: Shingles in more documents than this are known to be shared without looking at all their postings together.
COMMON = 2048
#: Rows of ids that may be broadcast; more are joined by a shuffle.
MAX_BROADCAST = 2_000_000
#: Linking rounds before the remaining pairs are compared.
ROUNDS = 2
#: Bytes of texts that a Python worker gets at once.
BATCH_BYTES = 4 << 20
#: Columns of a set's parity sketch, 64 bits each.
SKETCH = [f"bits{i}" for i in range(8)]


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand texts to Python workers in small batches, whatever the session's limit for rows is."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _sets(docs: DataFrame) -> DataFrame:
    """One pass over the texts: a row for every document with its set's size
    and digest, and rows with each task's share of the frequency table."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << TABLE_BITS, np.uint32)
        for batch in batches:
            sizes, digests, n = [], [], batch.num_rows
            for text in batch.column("text").cast(pa.binary()):
                shingles = shingle_set(text.as_py())
                counts[shingles >> np.uint64(64 - TABLE_BITS)] += np.uint32(1)
                sizes.append(len(shingles)), digests.append(digest(shingles))
            yield pa.RecordBatch.from_pydict(
                {"doc": batch.column("doc"), "n": pa.array(sizes, pa.int64()), "digest": pa.array(digests, pa.binary()), "slice": pa.nulls(n, pa.int32()), "counts": pa.nulls(n, pa.binary())}
            )
        if counts.any():
            parts = [zlib.compress(c.tobytes(), 1) for c in np.minimum(counts, 65535).astype(np.uint16).reshape(SLICES, -1)]
            yield pa.RecordBatch.from_pydict(
                {"doc": pa.nulls(SLICES, pa.int64()), "n": pa.nulls(SLICES, pa.int64()), "digest": pa.nulls(SLICES, pa.binary()), "slice": pa.array(range(SLICES), pa.int32()), "counts": pa.array(parts, pa.binary())}
            )

    with _small_batches(docs.sparkSession):
        return materialize(docs.mapInArrow(read, "doc long, n long, digest binary, slice int, counts binary"))


def _frequencies(sets: DataFrame) -> np.ndarray:
    """The summed frequency table: a fixed number of counters."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch.column("slice").to_pylist(), batch.column("counts").to_pylist()):
                part = np.frombuffer(zlib.decompress(counts), np.uint16)
                sums[k] = sums[k] + part if k in sums else part.astype(np.int64)
        for k, total in sums.items():
            yield pa.RecordBatch.from_pydict({"slice": pa.array([k], pa.int32()), "counts": pa.array([zlib.compress(np.minimum(total, 2**32 - 1).astype(np.uint32).tobytes(), 1)], pa.binary())})

    rows = sets.filter("slice is not null").select("slice", "counts").repartition("slice").mapInArrow(add, "slice int, counts binary").collect()
    out = np.zeros((SLICES, (1 << TABLE_BITS) // SLICES), np.uint32)
    for row in rows:
        out[row["slice"]] = np.frombuffer(zlib.decompress(row["counts"]), np.uint32)
    return out.ravel()


def choose_prefix(shingles: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, int]:
    """A document's prefix and the number of matches it asks for.

    ``others`` estimates for every shingle in how many other documents it
    occurs; shingles are ordered by its magnitude and then by hash."""
    order = np.lexsort((shingles, np.frexp(others)[1]))
    shingles, others = shingles[order], others[order]
    least = -(-SIMILARITY * len(shingles) // 100)
    start = len(shingles) - least
    m = np.arange(1, min(MATCHES, least) + 1)
    postings = np.cumsum(others)[start + m - 1]
    best = int(m[np.argmin(start + m + postings + VERIFY_COST * postings / m**2)])
    return shingles[: start + best], best


def sketch(shingles: np.ndarray) -> np.ndarray:
    """For each of 64 places per column, whether an odd number of shingles falls there.

    Two sketches differ in no more places than the sets have shingles that
    are in only one of them."""
    places = 64 * len(SKETCH)
    counts = np.bincount((shingles % np.uint64(places)).astype(np.int64), minlength=places)
    return np.packbits((counts & 1).astype(bool)).view(np.int64)


def _prefixes(docs: DataFrame, frequencies: np.ndarray) -> DataFrame:
    """``doc``, ``need`` (matches asked for), ``rest`` (shingles behind the
    prefix), the whole set's sketch and the prefix itself, common shingles
    apart from rare ones."""
    usual = float(frequencies.mean())
    noise = usual + 4 * usual**0.5
    table = docs.sparkSession.sparkContext.broadcast(frequencies)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            needs, rests, rare, common, sketches = [], [], [], [], np.zeros((batch.num_rows, len(SKETCH)), np.int64)
            for at, text in enumerate(batch.column("text").cast(pa.binary())):
                shingles = shingle_set(text.as_py())
                sketches[at] = sketch(shingles)
                if len(shingles) == 0:
                    needs.append(0), rests.append(0), rare.append([]), common.append([])
                    continue
                others = np.maximum(table.value[shingles >> np.uint64(64 - TABLE_BITS)] - noise, 0.0)
                prefix, need = choose_prefix(shingles, others)
                often = table.value[prefix >> np.uint64(64 - TABLE_BITS)] >= noise + COMMON
                needs.append(need), rests.append(len(shingles) - len(prefix)), rare.append(prefix[~often].view(np.int64)), common.append(prefix[often].view(np.int64))
            kind = pa.list_(pa.int64())
            columns = {"doc": batch.column("doc"), "need": pa.array(needs, pa.int32()), "rest": pa.array(rests, pa.int32()), "rare": pa.array(rare, kind), "common": pa.array(common, kind)}
            yield pa.RecordBatch.from_pydict(columns | {name: pa.array(bits) for name, bits in zip(SKETCH, sketches.T)})

    with _small_batches(docs.sparkSession):
        return materialize(docs.mapInArrow(read, f"doc long, need int, rest int, rare array<long>, common array<long>, {', '.join(f'{name} long' for name in SKETCH)}"))


def _sent(ids: DataFrame) -> DataFrame:
    """``ids``, to be broadcast if they are few enough."""
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST else ids


def _similar(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` of documents whose sets are similar enough, from their whole texts."""
    needed = materialize(pairs.select(F.col("a").alias("doc")).union(pairs.select("b")).distinct())
    texts = docs.join(_sent(needed), "doc", "left_semi")
    first = texts.select(F.col("doc").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("doc").alias("b"), F.col("text").alias("text_b"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lru_cache(maxsize=64)(shingle_set)
        for batch in batches:
            good = []
            for x, y in zip(batch.column("text_a").cast(pa.binary()), batch.column("text_b").cast(pa.binary())):
                x, y = shingle_set(x.as_py()), known(y.as_py())
                both = len(np.intersect1d(x, y, assume_unique=True))
                good.append(100 * both >= SIMILARITY * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    with _small_batches(docs.sparkSession):
        return materialize(pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long"))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc``, ``n_shingles`` and ``component`` of every document.

    ``component`` is the smallest id that links lead to, the document's own
    included. Documents without words have no shingles and are linked with
    nothing. Rows that share an id count as one document; rows without an id
    get no component and link nothing. An empty table gives an empty result.
    """
    docs = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc"), whole_text(F.col(f"`{text_col}`")).alias("text"))
    sets = _sets(docs)
    frequencies = _frequencies(sets)
    sets = sets.filter("n is not null").select("doc", "n", "digest")
    classes = sets.filter("n > 0").groupBy("digest").agg(F.min("doc").alias("first"), F.min("n").alias("size")).filter("first is not null")
    equal = materialize(sets.join(classes, "digest").filter("doc != first").select(F.col("doc").alias("a"), F.col("first").alias("b")))

    kept = docs.filter("doc is not null").join(equal.select(F.col("a").alias("doc")), "doc", "left_anti")
    prefixes = _prefixes(kept, frequencies)
    # Rows that share an id have a sketch only where they agree.
    sketches = [F.when(F.min(name) == F.max(name), F.min(name)).alias(name) for name in SKETCH]
    needs = prefixes.groupBy("doc").agg(F.min("need").alias("need"), F.max("rest").alias("rest"), *sketches).join(sets.groupBy("doc").agg(F.min("n").alias("low"), F.max("n").alias("high")), "doc")
    needs = materialize(needs)
    # Shingles are in their global order, the common ones last.
    rare = prefixes.select("doc", F.posexplode("rare").alias("at", "shingle"))
    rare = rare.withColumn("shared", F.count("*").over(Window.partitionBy("shingle")) > 1).filter("shared").drop("shared")
    common = prefixes.select("doc", F.size("rare").alias("before"), F.posexplode("common").alias("at", "shingle"))
    postings = materialize(rare.union(common.select("doc", F.col("before") + F.col("at"), "shingle")))

    found, used = components(equal), None
    for _ in range(ROUNDS):
        open_ = materialize(_connecting(postings, found).join(needs.drop("need", *SKETCH), "doc"))
        # A shingle within one component stays within one: later rounds need no other postings.
        postings = open_.select("doc", "at", "shingle")
        typical = open_ if used is None else open_.join(_sent(used), "doc", "left_anti")
        hubs = typical.groupBy("shingle").agg(F.max_by(F.struct("doc", "component", "low", "high", "rest", "at", "rank"), F.struct("open", "doc")).alias("hub"))
        met = open_.alias("a").join(hubs, "shingle").filter(_can_meet("a", "hub") & (F.col("a.component") != F.col("hub.component"))).groupBy("doc", "low", "rest", F.struct("hub.doc", "hub.low", "hub.rest").alias("hub")).agg(F.count("*").alias("met"))
        met = met.filter(_reachable(F.col("met"), F.col("low"), F.col("hub.low"), F.col("rest"), F.col("hub.rest")))
        best = materialize(met.groupBy(F.col("doc").alias("a")).agg(F.max_by("hub.doc", F.struct("met", "hub.doc")).alias("b")))
        found = components(found.union(_similar(best, docs)).toDF("a", "b"))
        tried = best.select(F.col("b").alias("doc")).distinct()
        used = tried if used is None else used.union(tried)

    open_ = materialize(_connecting(postings, found).join(needs, "doc"))
    a, b = open_.alias("a"), open_.alias("b")
    fits = (F.col("a.component") < F.col("b.component")) & _can_meet("a", "b") & _alike("a", "b")
    enough = _reachable(F.count("*"), F.min("a.low"), F.min("b.low"), F.max("a.rest"), F.max("b.rest")) & (F.count("*") >= F.min(F.least("a.need", "b.need")))
    pairs = (
        a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & fits)
        .groupBy(F.col("a.doc").alias("a"), F.col("b.doc").alias("b"))
        .agg(enough.alias("enough"))
        .filter("enough")
    )
    found = components(found.union(_similar(materialize(pairs.select("a", "b")), docs)).toDF("a", "b"))
    own = sets.select("doc", F.col("n").alias("n_shingles")).join(found.withColumnRenamed("node", "doc"), "doc", "left")
    return own.select("doc", "n_shingles", F.coalesce("component", "doc").alias("component"))


def _reachable(met: Column, size_a: Column, size_b: Column, rest_a: Column, rest_b: Column) -> Column:
    """Whether two sets that share ``met`` shingles in their prefixes can be
    similar enough: all others they share lie behind one of the prefixes."""
    return (100 + SIMILARITY) * (met + F.greatest(rest_a, rest_b)) >= SIMILARITY * (size_a + size_b)


def _can_meet(a: str, b: str) -> Column:
    """Whether sets that meet in a shingle can be similar enough.

    Up to that shingle they share no more than the lower of its two ranks
    among shingles that could be shared at all, and behind it no more than
    what is left of the shorter rest. This drops documents that have one
    common passage and little else in common before they become pairs."""
    of = lambda side, name: F.col(f"{side}.{name}")
    most = F.least(of(a, "rank"), of(b, "rank")) + F.least(of(a, "high") - of(a, "at"), of(b, "high") - of(b, "at")) - 1
    return (100 + SIMILARITY) * most >= SIMILARITY * (of(a, "low") + of(b, "low"))


def _alike(a: str, b: str) -> Column:
    """Whether sets with these sketches can be similar enough: no more than
    their share of all shingles may be in only one of the two."""
    differ = sum((F.coalesce(F.bit_count(F.col(f"{a}.{name}").bitwiseXOR(F.col(f"{b}.{name}"))), F.lit(0)) for name in SKETCH), F.lit(0))
    return (100 + SIMILARITY) * differ <= (100 - SIMILARITY) * (F.col(f"{a}.high") + F.col(f"{b}.high"))


def _connecting(postings: DataFrame, found: DataFrame) -> DataFrame:
    """Postings of the shingles that occur in more than one component, with
    the component, the shingle's rank among these in its document, and their number ``open``."""
    rows = postings.join(_sent(found.withColumnRenamed("node", "doc")), "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    between = rows.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high").select("shingle")
    rows = rows.join(between, "shingle", "left_semi")
    own = Window.partitionBy("doc")
    return rows.withColumn("rank", F.row_number().over(own.orderBy("at"))).withColumn("open", F.count("*").over(own))


def group_near_duplicates(spark: SparkSession, src_dir: str) -> DataFrame:
    """Size of every document's shingle set and the group of near duplicates it belongs to."""
    rows = similar_groups(spark.read.parquet(table_path(src_dir, "documents")))
    return rows.select(F.col("doc").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates of a document with a smaller id; rows without an id stay."""
    groups = similar_groups(docs).filter("component != doc").select(F.col("doc").alias("doc_id")).distinct()
    return docs.join(materialize(groups), "doc_id", "left_anti").select(*docs.columns)
