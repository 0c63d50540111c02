"""Benchmark decontamination: passages of test items in training texts.

Every window of ten consecutive item words goes into a hash set that is sent
to the executors. They roll the same hash over each document's words, check
every hit word by word, and report the words inside windows and the items
these belong to. Documents or only the passages can then be removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exposcore.llm.terms import PATTERN, item_blocks, terms
from exposcore.sources.tables import table_path

#: Consecutive words that make a passage; a shorter item is one passage as a whole.
WINDOW = 10
#: Item text whose windows are sent to the executors at once; more is scanned for in several passes.
BLOCK_BYTES = 32 << 20
#: Places of a text that are compared at once.
AT_ONCE = 1 << 17
_FACTORS = np.random.default_rng(13).integers(1, 2**64 - 1, WINDOW, np.uint64) | np.uint64(1)


class Windows:
    """The windows of some items, by length, as sorted hashes with their words."""

    def __init__(self, items: list[tuple[int, list[bytes]]]):
        self.words = {w: k for k, w in enumerate(sorted({w for _, words in items for w in words}), 1)}
        rows: dict[int, dict[tuple[int, ...], set[int]]] = {}
        for item, words in items:
            numbers, size = [self.words[w] for w in words], min(WINDOW, len(words))
            for at in range(len(numbers) - size + 1):
                rows.setdefault(size, {}).setdefault(tuple(numbers[at : at + size]), set()).add(item)
        self.by_size = {}
        for size, found in rows.items():
            windows = np.array(list(found), np.int64)
            hashes = self._hash(windows)
            order = np.argsort(hashes, kind="stable")
            self.by_size[size] = hashes[order], windows[order], [sorted(found[tuple(w)]) for w in windows[order].tolist()]

    @staticmethod
    def _hash(windows: np.ndarray) -> np.ndarray:
        return (windows.astype(np.uint64) * _FACTORS[: windows.shape[1]]).sum(axis=1, dtype=np.uint64)

    def find(self, words: list[bytes]) -> tuple[np.ndarray, set[int]]:
        """Which of a text's words lie inside a window, and the items of these windows."""
        numbers = np.fromiter(map(self.words.get, words, [0] * len(words)), np.int64, len(words))
        hit, items = np.zeros(len(words) + 1, np.int64), set()
        unknown = np.concatenate([[0], np.cumsum(numbers == 0)])
        for size, known in self.by_size.items():
            starts = np.flatnonzero(unknown[size:] == unknown[:-size])
            for at in range(0, len(starts), AT_ONCE):
                self._find(numbers, starts[at : at + AT_ONCE], size, *known, hit, items)
        return np.cumsum(hit[:-1]) > 0, items

    def _find(self, numbers: np.ndarray, starts: np.ndarray, size: int, hashes: np.ndarray, windows: np.ndarray, owners: list[list[int]], hit: np.ndarray, items: set[int]) -> None:
        here = numbers[starts[:, None] + np.arange(size)]
        looked_for = self._hash(here)
        at = np.searchsorted(hashes, looked_for)
        left = np.arange(len(starts))
        # Windows of equal hash stand side by side; nearly always there is one at most.
        while len(left := left[at[left] < len(hashes)]) and len(left := left[hashes[at[left]] == looked_for[left]]):
            same = (windows[at[left]] == here[left]).all(axis=1)
            np.add.at(hit, starts[left[same]], 1)
            np.add.at(hit, starts[left[same]] + size, -1)
            items.update(*[owners[k] for k in set(at[left[same]].tolist())])
            left = left[~same]
            at[left] += 1


def _runs(inside: np.ndarray) -> list[int]:
    """Start and end of every run of true values, one after the other."""
    return np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8))).tolist()


def _spans(text: str, runs: list[int]) -> list[int]:
    """First and last code point, end exclusive, of these runs of words."""
    places = [m.span() for m in re.finditer(PATTERN, text)]
    return [places[at - k][k] for at, k in zip(runs, [0, 1] * len(runs))]


def find(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Passages of ``items`` in every row of ``docs``.

    The result has ``text`` as it was, all other columns as a struct ``row``,
    and ``n_words``, ``runs``, ``spans`` and ``items``. ``runs`` holds start
    and end, end exclusive, of every run of words inside passages, one after
    the other; ``spans`` the same in code points. ``items`` has the ids of the
    items in ascending order. Null and empty texts have no words. Items that
    share an id count as one; those without an id or words find nothing.
    Repeated documents are judged each on its own; without items nothing is
    found, and an empty table gives an empty result."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col] or [F.lit(None).cast("string").alias(text_col)]
    empty = F.array().cast("array<long>")
    rows = docs.select(F.struct(*others).alias("row"), F.col(f"`{text_col}`").alias("text"), F.lit(0).cast("long").alias("n_words"), empty.alias("runs"), empty.alias("spans"), empty.alias("items"))
    kind = pa.list_(pa.int64())
    for block in item_blocks(items, item_id, item_text, BLOCK_BYTES):
        known = docs.sparkSession.sparkContext.broadcast(Windows(block))

        def read(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts, runs, spans, owners = [], [], [], []
                for text, before, others in zip(batch.column("text").cast(pa.binary()), batch.column("runs").to_pylist(), batch.column("items").to_pylist()):
                    text = text.as_py() or b""
                    words = terms(text)
                    inside, found = known.value.find(words)
                    for start, end in zip(before[::2], before[1::2]):
                        inside[start:end] = True
                    counts.append(len(words)), runs.append(_runs(inside)), owners.append(sorted(found.union(others)))
                    spans.append(_spans(text.decode(), runs[-1]) if runs[-1] else [])
                columns = [batch.column("row"), batch.column("text"), pa.array(counts, pa.int64()), *[pa.array(x, kind) for x in (runs, spans, owners)]]
                yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

        rows = rows.mapInArrow(read, rows.schema)
    return rows


def n_hit() -> Column:
    """Words inside passages."""
    return F.aggregate("runs", F.lit(0).cast("long"), lambda total, place: place - total)


def remove(docs: DataFrame, items: DataFrame, max_share: float = 0.5, text_col: str = "text") -> DataFrame:
    """``docs`` without passages of ``items``, its columns unchanged.

    Documents of whose words more than ``max_share`` lie in such passages go
    as a whole, with 0 every document that has one. Others lose the passages
    and keep the text around them as it is. Documents without a passage stay
    untouched, those without text too."""
    found = find(docs, items, text_col).filter(n_hit() <= max_share * F.col("n_words"))
    edges = F.concat(F.array(F.lit(0).cast("long")), "spans", F.array(F.char_length("text").cast("long")))
    pieces = F.transform(F.sequence(F.lit(0), F.size("spans"), F.lit(2)), lambda k: F.substr("text", (edges[k] + 1).cast("int"), (edges[k + 1] - edges[k]).cast("int")))
    text = F.when(F.size("runs") > 0, F.array_join(pieces, "")).otherwise(F.col("text"))
    return found.select(*[text.alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns])


def rate_documents(spark: SparkSession, src_dir: str) -> DataFrame:
    """How much of every row of ``documents`` repeats passages of ``benchmark``, and of which items."""
    docs = spark.read.parquet(table_path(src_dir, "documents")).select("doc_id", "text")
    found = find(docs, spark.read.parquet(table_path(src_dir, "benchmark")))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "row.doc_id", "n_words", n_hit().alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"), (F.size("runs") > 0).alias("contaminated")
    )
