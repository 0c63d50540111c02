"""Ranked search of a corpus for many texts at once.

A document scores for every term it shares with the text searched for: rare
terms count more, repeats less and less, and long documents get less for
each. Blocks of documents are searched apart, each with one list per term,
highest impact first. The lists of a text's terms are read side by side. Every
document met is looked up in all of them, which also marks its places there as
seen, and no document behind the seen front of every list can score more than
the impacts there add up to. The search of a block stops once that is below
the score that is still good enough.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exposcore.llm.terms import item_blocks, terms
from exposcore.llm.words import whole_text
from exposcore.sources.tables import materialize, table_path

#: Share of a term's impact that depends on the document's length, in hundredths.
LENGTH_SHARE = 75
#: Text searched for at once; more takes several passes over the corpus.
BLOCK_BYTES = 4 << 20
#: Postings that are indexed and searched at once, which bounds a task's memory.
BLOCK_POSTINGS = 1_500_000
#: Places read first in every list; each further step reads twice as many.
FIRST_READ = 64


def _with_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc``, its ``length`` in terms, and the looked-for terms in it with their frequencies."""
    known = docs.sparkSession.sparkContext.broadcast(numbers)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found, often = [], [], []
            for text in batch.column("text").cast(pa.binary()):
                words = terms(text.as_py())
                counts = Counter(map(known.value.get, words))
                counts.pop(None, None)
                lengths.append(len(words)), found.append(list(counts)), often.append(list(counts.values()))
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(lengths, pa.int64()), pa.array(found, kind), pa.array(often, kind)], ["doc", "length", "terms", "often"])

    return materialize(docs.mapInArrow(read, "doc long, length long, terms array<int>, often array<int>"))


class ImpactLists:
    """One list per term over a block of documents: by falling impact for reading, by document for looking up."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, n_terms: int, n_docs: int):
        order = np.lexsort((doc, term))
        self.docs, self.impacts = doc[order], impact[order]
        self.starts = np.searchsorted(term[order], np.arange(n_terms + 1))
        self.by_impact = np.lexsort((self.docs, -self.impacts, term[order]))
        self.place = np.empty(len(order), np.int64)
        self.place[self.by_impact] = np.arange(len(order))
        self.n_docs = n_docs

    def search(self, wanted: list[tuple[int, int]], k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores that may be among the ``k`` best for the terms
        ``wanted`` (term and repeats), those below ``least`` left out."""
        lists = [(int(self.starts[t]), int(self.starts[t + 1]), times) for t, times in wanted if self.starts[t] < self.starts[t + 1]]
        seen = [np.zeros(end - start + 1, bool) for start, end, _ in lists]
        front = [0] * len(lists)
        met = np.zeros(self.n_docs, bool)
        docs, scores, depth, step = np.zeros(0, np.int64), np.zeros(0, np.int64), 0, FIRST_READ
        while True:
            parts = [self.docs[self.by_impact[start + depth : min(end, start + depth + step)]] for start, end, _ in lists if start + depth < end]
            if not parts:
                return docs, scores
            new = np.unique(np.concatenate(parts))
            new = new[~met[new]]
            met[new] = True
            total = np.zeros(len(new), np.int64)
            for (start, end, times), marks in zip(lists, seen):
                own = self.docs[start:end]
                at = np.searchsorted(own, new)
                there = np.flatnonzero((at < end - start) & (own[np.minimum(at, end - start - 1)] == new))
                at = at[there] + start
                total[there] += times * self.impacts[at]
                marks[self.place[at] - start] = True
            docs, scores = np.concatenate([docs, new]), np.concatenate([scores, total])
            if len(scores) > k:
                kth = np.partition(scores, len(scores) - k)[len(scores) - k]
                least = max(least, int(kth))
                docs, scores = docs[scores >= least], scores[scores >= least]
            depth, step, most = depth + step, step * 2, 0
            for i, (start, end, times) in enumerate(lists):
                front[i] += int(np.argmin(seen[i][front[i] :]))  # the last mark stays false
                if start + front[i] < end:
                    most += times * int(self.impacts[self.by_impact[start + front[i]]])
            if most < least:
                return docs, scores


def _best_by_task(index: DataFrame, wanted: dict[int, list[tuple[int, int]]], weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """``item``, ``doc`` and ``score`` of what each task finds best."""
    known = index.sparkSession.sparkContext.broadcast((wanted, weights))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, weights = known.value
        best = {item: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for item in wanted}

        def search(parts: list[tuple[np.ndarray, ...]]) -> None:
            ids, lengths, sizes, term, often = map(np.concatenate, zip(*parts))
            doc = np.repeat(np.arange(len(ids)), sizes)
            shorter = 100 - LENGTH_SHARE + (LENGTH_SHARE * lengths * n_docs) // n_terms
            impact = weights[term] * ((1_000_000_000 * often) // (1000 * often + 8 * shorter[doc]))
            lists = ImpactLists(term, doc, impact, len(weights), len(ids))
            for item, terms_of in wanted.items():
                docs, scores = best[item]
                found, new = lists.search(terms_of, k, int(scores[-1]) if len(scores) >= k else 1)
                docs, scores = np.concatenate([docs, ids[found]]), np.concatenate([scores, new])
                order = np.lexsort((docs, -scores))[:k]
                best[item] = docs[order], scores[order]

        parts, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                arrays = [part.column("terms").flatten(), part.column("often").flatten()]
                parts.append(tuple(np.asarray(x, np.int64) for x in (part.column("doc"), part.column("length"), part.column("terms").value_lengths(), *arrays)))
                size += len(arrays[0])
                if size >= BLOCK_POSTINGS:
                    search(parts)
                    parts, size = [], 0
        if parts:
            search(parts)
        for item, (docs, scores) in best.items():
            if len(docs):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(docs), item)), pa.array(docs), pa.array(scores)], ["item", "doc", "score"])

    return index.mapInArrow(read, "item long, doc long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` best documents for every item: ``item``, ``rank``, ``doc`` and ``score``.

    Scores are whole numbers above 0; of equal ones the smaller document id
    comes first. Documents without text or terms are never found and do not
    count in any statistic; those without an id are left out. Rows that share
    an id are documents of their own. An item finds less than ``k`` if fewer
    share a term with it. Items without an id or terms find nothing; texts
    that share an item's id are one text, one behind the other. An empty table
    on either side gives an empty result."""
    docs = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc"), whole_text(F.col(f"`{text_col}`")).alias("text")).filter("doc is not null")
    out = docs.sparkSession.createDataFrame([], "item long, rank int, doc long, score long")
    for block in item_blocks(items, item_id, item_text, BLOCK_BYTES):
        texts: dict[int, Counter] = {}
        for item, words in block:
            texts.setdefault(item, Counter()).update(words)
        numbers = {w: i for i, w in enumerate(sorted(set().union(*texts.values())))}
        index = _with_terms(docs, numbers).filter("length > 0")
        n_docs, n_terms = index.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
        # One count per looked-for term, whatever the corpus.
        holding = np.zeros(len(numbers), np.int64)
        for row in index.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            holding[row["term"]] = row["count"]
        weights = np.array([int(1000 * log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
        wanted = {item: sorted((numbers[w], times) for w, times in words.items()) for item, words in texts.items()}
        found = _best_by_task(index.filter(F.size("terms") > 0), wanted, weights, n_docs, n_terms, k)
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
        best = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        out = out.union(best.select("item", "rank", "doc", "score"))
    return out


def search_benchmark(spark: SparkSession, src_dir: str) -> DataFrame:
    """The ten rows of ``documents`` that match each item of ``benchmark`` best."""
    docs = spark.read.parquet(table_path(src_dir, "documents")).select("doc_id", "text")
    found = search(docs, spark.read.parquet(table_path(src_dir, "benchmark")))
    return found.select(F.col("item").alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score")
