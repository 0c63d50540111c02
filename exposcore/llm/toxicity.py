"""Toxicity scores from gradient-boosted trees over dense text features.

A lexicon is learned from labelled documents: words that occur far more often
in toxic ones. The trees see how dense its words are and how close to the
second person, beside capitals, punctuation and obfuscated spellings.
Isotonic regression on documents the trees have not seen turns their output
into probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exposcore.llm.words import whole_text
from exposcore.sources.tables import materialize, table_path

#: Labelled documents that lexicon and trees are learned from, at most.
MAX_TRAINING = 100_000
#: A lexicon word occurs in at least so many labelled documents, this share of them toxic.
MIN_DOCUMENTS, MIN_TOXIC_SHARE = 8, 0.8
#: Words on either side that count as close to a pronoun.
NEAR = 4
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros".split())
#: Digits and signs written in place of letters.
DISGUISES = str.maketrans("013457@$!", "oieastasi")
MARKS = re.compile(r"[!?]")
BEYOND_A_TO_Z = re.compile(r"[^\W\d_a-z]")
DISGUISED = re.compile(r"[^\W\d_][*@$!0-9]+[^\W\d_]")
EDGES = ".,;:!?\"'()[]{}<>|*#%&$-_"
FEATURES = ["hits", "density", "kinds", "near_you", "disguised_hits", "capitals", "marks", "disguised", "length"]


def features(text: str, lexicon: frozenset[str]) -> list[float]:
    """The features of one text, in the order of ``FEATURES``; all zero for an empty one."""
    words = [w.strip(EDGES) for w in text.lower().split()]
    n = len(words) or 1
    hits = [i for i, w in enumerate(words) if w in lexicon]
    close = sum(1 for i in hits if not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]))
    odd = DISGUISED.findall(text)
    hidden = sum(1 for w in words if w not in lexicon and w.translate(DISGUISES) in lexicon) if odd else 0
    capitals = sum(map(str.isupper, BEYOND_A_TO_Z.findall(text)))
    size = len(text) or 1
    return [float(len(hits)), len(hits) / n, float(len({words[i] for i in hits})), float(close), float(hidden), capitals / size, len(MARKS.findall(text)) / size, len(odd) / n, float(len(words))]


def learn_lexicon(labelled: DataFrame) -> frozenset[str]:
    """Words of ``text`` that tell ``label`` 1.

    Their number is bounded by that of labelled texts, each of which counts once."""
    words = F.array_distinct(F.transform(F.split(F.lower("text"), r"\s+"), lambda w: F.btrim(w, F.lit(EDGES))))
    counts = labelled.select("label", F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n"), F.avg("label").alias("share"))
    chosen = counts.filter((F.col("n") >= MIN_DOCUMENTS) & (F.col("share") >= MIN_TOXIC_SHARE) & (F.col("word") != ""))
    return frozenset(r["word"] for r in chosen.toLocalIterator())


def with_features(docs: DataFrame, lexicon: frozenset[str]) -> DataFrame:
    """The features of every ``text``, beside its other columns as a struct ``row``."""
    known = docs.sparkSession.sparkContext.broadcast(lexicon)
    rest = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*rest).alias("row"), whole_text("text").alias("text"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = zip(*[features(t, known.value) for t in batch.column("text").to_pylist()])
            columns = [pa.array(v, pa.float64()) for v in values] or [pa.array([], pa.float64())] * len(FEATURES)
            yield pa.RecordBatch.from_arrays([batch.column("row"), *columns], ["row", *FEATURES])

    schema = rows.select("row", *[F.lit(0.0).alias(f) for f in FEATURES]).schema
    return rows.mapInArrow(read, schema)


def few_labels(labels: DataFrame, most: int = MAX_TRAINING) -> DataFrame:
    """At most about ``most`` of the labelled ids, chosen by hash, so that they can be sent to every executor."""
    total = labels.count()
    return labels if total <= most else labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(total)) < most)


def score(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``score`` between 0 and 1 to ``docs``, learned from ``labelled``; ``text`` goes.

    ``labelled`` has ``text`` and ``label``, 1 for toxic; rows without a label
    are ignored. If all labels agree, that label is every document's score;
    without labels it is 0. A null text scores like an empty one. Other columns
    stay whatever their names, but for one called ``score``, which is replaced."""
    labelled = labelled.filter("label is not null").select(F.col("label").cast("double").alias("label"), whole_text("text").alias("text"))
    lexicon = learn_lexicon(labelled)
    order = F.xxhash64("text", "label")
    known = with_features(labelled.withColumn("quarter", F.pmod(order, F.lit(4))), lexicon)
    known = materialize(known.select("row.*", *FEATURES))
    low, high = known.agg(F.min("label"), F.max("label")).first()
    rows = with_features(docs, lexicon)
    others = [F.col("row").getField(c).alias(c) for c in docs.columns if c not in ("text", "score")]
    if low == high:
        return rows.select(*others, F.lit(float(low or 0.0)).alias("score"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    part = materialize(vectors.transform(known).select("features", "label", "quarter"))
    trees = GBTClassifier(maxIter=15, maxDepth=4, stepSize=0.3, seed=5, minInstancesPerNode=10).fit(part.filter("quarter != 0"))
    raw = lambda df: trees.transform(df).withColumn("raw", vector_to_array("probability")[1])
    curve = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(raw(part.filter("quarter = 0")).select("raw", "label"))
    scored = curve.transform(raw(vectors.transform(rows)))
    return scored.select(*others, F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))


def held_out(doc_id: Column) -> Column:
    """One document in five, by its id, whose label is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def score_documents(spark: SparkSession, src_dir: str) -> DataFrame:
    """Toxicity of every document in the ``documents`` table, learned from ``labels``."""
    docs = spark.read.parquet(table_path(src_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(src_dir, "labels")).select("doc_id", F.col("toxic").alias("label"))
    learned = docs.join(F.broadcast(few_labels(labels.filter(~held_out(F.col("doc_id")) & F.col("label").isNotNull()))), "doc_id")
    rows = score(docs, learned)
    return rows.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
