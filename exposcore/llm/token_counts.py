"""Token counts by source, language and tokenizer version, kept current by deltas.

Every batch of changes is stored as signed sums: inserts add, deletes
subtract, and a revised count adds its difference. Totals are the sum of all
committed batches. A batch has one folder of its own, so committing it again
replaces it and changes nothing.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exposcore.llm.bpe import BATCH, loaded
from exposcore.llm.words import whole_text
from exposcore.sources.tables import job_dir, table_path

KEYS = ["source", "lang", "version"]


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``source``, ``lang``, ``version`` (the tokenizer file's name) and ``n_tokens`` of every document; a null text has none."""
    with open(tokenizer, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select("source", "lang", whole_text("text").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(definition.value)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                part = batch.slice(at, BATCH)
                sizes = [len(ids) // 4 for ids in bpe.encode(part.column("text").to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column("source"), part.column("lang"), pa.array(sizes, pa.int64())], ["source", "lang", "n_tokens"])

    schema = T.StructType([rows.schema["source"], rows.schema["lang"], T.StructField("n_tokens", T.LongType())])
    version = os.path.splitext(os.path.basename(tokenizer))[0]
    return rows.mapInArrow(count, schema).withColumn("version", F.lit(version))


class TokenTotals:
    """Additive totals below one folder, maintained by committed batches."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def commit(self, batch: str, inserted: DataFrame | None = None, deleted: DataFrame | None = None) -> None:
        """Store a batch's signed sums under its name, in place of an earlier attempt.

        ``inserted`` and ``deleted`` have the columns of ``KEYS`` and
        ``n_tokens``, one row per document. A revised document is in both,
        deleted with its old count and inserted with the new one. At least
        one of the two must be given; either may be empty."""
        if inserted is None and deleted is None:
            raise ValueError(f"batch {batch} has neither inserted nor deleted rows")
        signed = [rows.select(*KEYS, (F.col("n_tokens") * sign).alias("n_tokens"), F.lit(sign).alias("n_docs")) for rows, sign in ((inserted, 1), (deleted, -1)) if rows is not None]
        changes = signed[0] if len(signed) == 1 else signed[0].union(signed[1])
        sums = changes.groupBy(*KEYS).agg(F.sum("n_docs").cast("long").alias("n_docs"), F.sum("n_tokens").cast("long").alias("n_tokens"))
        sums.write.mode("overwrite").parquet(os.path.join(self.folder, f"batch={batch}"))

    def totals(self) -> DataFrame:
        """Documents and tokens by source, language and tokenizer version, without those that have none left."""
        deltas = self.spark.read.option("basePath", self.folder).parquet(self.folder)
        sums = deltas.groupBy(*KEYS).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
        return sums.filter("n_docs != 0 or n_tokens != 0")


def total_tokens(spark: SparkSession, src_dir: str, tokenizer: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Token totals of the ``documents`` table, committed as one batch of inserts."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    totals = TokenTotals(spark, out_dir or job_dir(spark, "token-totals"))
    totals.commit("documents", count_tokens(spark.read.parquet(table_path(src_dir, "documents")), path))
    return totals.totals()
