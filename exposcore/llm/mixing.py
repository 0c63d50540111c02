"""Mixing sources to target weights by hierarchical budgeting.

A token budget is handed down a tree of domains, languages and sources.
Every node gets its share by weight, but no more than its documents can
give; what it leaves goes to its siblings, and to other branches only when
all siblings are full. Each source then contributes whole epochs and, of the
last one, the documents that come first in a seeded order until its budget
is spent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exposcore.llm.words import whole_text
from exposcore.sources.tables import materialize, table_path

TREE = ["domain", "lang", "source"]
#: Without a weight of its own a node weighs its tokens to this power: less than 1 favours small sources.
FLATTENING = 0.7
#: How often a document may be repeated.
MAX_EPOCHS = 4
#: Bits of the seeded order that cut a source into pieces before any piece is sorted.
PIECE_BITS = 12


def _fill(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Split each parent's ``budget`` among its ``nodes`` by weight, none above its ``room``.

    With nodes in order of room per weight, the level all others are filled
    to is the highest that any node would get if those before it were full."""
    family = Window.partitionBy(*parent)
    line = family.orderBy(F.col("room") / F.col("weight"), *TREE[: len(parent)])
    before = F.coalesce(F.sum("room").over(line.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(line.rowsBetween(0, Window.unboundedFollowing))
    nodes = nodes.withColumn("level", (F.col("budget") - before) / rest)
    return nodes.withColumn("budget", F.least("room", F.col("weight") * F.max("level").over(family))).drop("level")


def leaf_budgets(leaves: DataFrame, share: float, max_epochs: int, weights: dict[tuple[str, ...], float] | None = None) -> DataFrame:
    """Token budget of every leaf of the tree.

    ``leaves`` has the columns of ``TREE`` and ``tokens``. ``weights`` maps
    paths such as ``("web", "en")`` to the node's weight among its siblings;
    a weight of 0 leaves a branch out. The whole budget is ``share`` of all
    tokens."""
    spark = leaves.sparkSession
    given = spark.createDataFrame(
        [(*path, *[None] * (3 - len(path)), len(path), float(w)) for path, w in (weights or {}).items()],
        "g1 string, g2 string, g3 string, depth int, given double",
    )
    at = lambda path: reduce(lambda a, b: a & b, [F.col(c) == F.col(f"g{k + 1}") for k, c in enumerate(path)])
    above = leaves.agg((F.sum("tokens") * F.lit(float(share))).alias("budget")).withColumn("all", F.lit(0))
    for depth in range(1, 4):
        leaves = leaves.join(given.filter((F.col("depth") == depth) & (F.col("given") <= 0)), at(TREE[:depth]), "left_anti")
    keys = ["all"]
    for depth in range(1, 4):
        path = TREE[:depth]
        nodes = leaves.groupBy(*path).agg(F.sum("tokens").cast("double").alias("tokens")).withColumn("all", F.lit(0))
        nodes = nodes.join(given.filter(F.col("depth") == depth), at(path), "left")
        weight = F.coalesce("given", F.pow("tokens", F.lit(FLATTENING)))
        nodes = nodes.select("all", *path, (F.col("tokens") * max_epochs).alias("room"), weight.alias("weight")).join(above, keys)
        above = materialize(_fill(nodes, keys).select("all", *path, "budget"))
        keys = ["all", *path]
    return above.drop("all")


def mixture(docs: DataFrame, share: float = 1.0, max_epochs: int = MAX_EPOCHS, seed: int = 0, weights: dict | None = None, domain: Column | None = None, tokens: Column | None = None) -> DataFrame:
    """The chosen documents, once for every epoch they are used in.

    Adds ``domain``, ``epoch`` (from 1) and ``n_tokens``; input columns of
    these names are replaced. ``domain`` defaults to the source's name without
    its number and ``tokens`` to the number of words. A null language or
    source is a node of its own, named by the empty string. Documents without
    tokens are never chosen. Equal rows are chosen together. An empty table
    gives an empty result.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("domain", "epoch", "n_tokens")]
    text = whole_text(F.col("text"))
    size = tokens if tokens is not None else F.regexp_count(text, F.lit(r"[^ \x09-\x0D]+"))
    field = domain if domain is not None else F.regexp_replace(F.col("source"), "[0-9]+$", "")
    rows = docs.select(
        F.struct(*kept).alias("row"),
        *[F.coalesce(c, F.lit("")).alias(n) for n, c in zip(TREE, (field, F.col("lang"), F.col("source")))],
        size.cast("long").alias("n_tokens"),
        F.xxhash64(F.lit(seed), F.col("doc_id"), text).alias("place"),
    ).filter("n_tokens > 0")

    narrow = materialize(rows.drop("row"))
    leaves = materialize(narrow.groupBy(*TREE).agg(F.sum("n_tokens").alias("tokens")))
    plan = leaf_budgets(leaves, share, max_epochs, weights).join(leaves, TREE)
    plan = plan.withColumn("whole", F.floor(F.col("budget") / F.col("tokens") + 1e-9)).withColumn("rest", F.col("budget") - F.col("whole") * F.col("tokens"))
    plan = materialize(plan.select(*TREE, "whole", "rest"))

    # The last epoch's cut: first the piece it falls into, then the place inside that piece.
    piece = F.shiftright("place", 64 - PIECE_BITS)
    pieces = narrow.groupBy(*TREE, piece.alias("piece")).agg(F.sum("n_tokens").alias("size"))
    pieces = pieces.withColumn("upto", F.sum("size").over(Window.partitionBy(*TREE).orderBy("piece"))).join(plan, TREE)
    cut = pieces.filter("upto > rest").groupBy(*TREE, "whole", "rest").agg(F.min_by(F.struct("piece", (F.col("upto") - F.col("size")).alias("before")), "piece").alias("cut"))
    inside = narrow.withColumn("piece", piece).join(cut.select(*TREE, F.col("cut.piece").alias("piece"), (F.col("rest") - F.col("cut.before")).alias("left")), [*TREE, "piece"])
    inside = inside.groupBy(*TREE, "left", "place").agg(F.sum("n_tokens").alias("size"))
    inside = inside.withColumn("upto", F.sum("size").over(Window.partitionBy(*TREE).orderBy("place"))).filter("upto <= left")
    last = inside.groupBy(*TREE).agg(F.max("place").alias("last"))
    start = F.shiftleft(F.col("cut.piece").cast("long"), 64 - PIECE_BITS)
    plan = cut.join(last, TREE, "left").select(*TREE, "whole", F.coalesce("last", F.when(F.col("cut.piece") > -(1 << (PIECE_BITS - 1)), start - 1)).alias("last"))

    rows = rows.join(materialize(plan), TREE)
    epochs = F.col("whole") + F.when(F.col("place") <= F.col("last"), 1).otherwise(0)
    rows = rows.filter(epochs > 0).withColumn("epoch", F.explode(F.sequence(F.lit(1), epochs.cast("int"))))
    return rows.select("row.*", "domain", "epoch", "n_tokens")


def mix_documents(spark: SparkSession, src_dir: str) -> DataFrame:
    """The training mixture drawn from the ``documents`` table: which document in which epochs."""
    return mixture(spark.read.parquet(table_path(src_dir, "documents"))).drop("text")
