"""Byte-pair encoding and decoding of whole texts.

Words are encoded by speculation and proof. Greedy longest matches propose
the tokens of every new word; one vectorised test over all new words then
checks every pair of neighbours, because an encoding is the one the merges
give exactly when no merge across any border would have come first. Only
words with a failing pair go through the merges themselves.

A tokenizer file holds a vocabulary with word ends, in which each token is
made by one merge and tokens are numbered in merge order.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exposcore.llm.words import whole_text
from exposcore.sources.tables import table_path

END = "</w>"
#: Stands for the word end as one character; no token spelling contains a space.
MARK = " "
NEVER = 1 << 40
#: Characters that str.split takes for white space and tokenizers do not.
SEPARATORS = "\x1c\x1d\x1e\x1f"
#: Letters from which a word is merged with a heap.
LONG_WORD = 400
#: Words whose encodings a task remembers; beyond that it starts anew.
REMEMBERED = 1_500_000


def _byte_letters() -> list[str]:
    """The letter that spells each byte: printable Latin-1 characters spell
    themselves, all others the characters from code point 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class Bpe:
    """Encoder and decoder for one tokenizer file, given as its JSON text."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.ids = {t.replace(END, MARK): i for t, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*self.ids.values(), *self.special.values()]) + 1
        self.pieces = [""] * size
        for piece, i in [*model["vocab"].items(), *self.special.items()]:
            self.pieces[i] = piece
        self.left, self.right = np.full(size, -1, np.int64), np.full(size, -1, np.int64)
        self.merged: dict[tuple[int, int], int] = {}
        for a, b in (m if isinstance(m, list) else m.split(" ") for m in model["merges"]):
            a, b = a.replace(END, MARK), b.replace(END, MARK)
            pair, i = (self.ids[a], self.ids[b]), self.ids[a + b]
            self.merged[pair] = i
            self.left[i], self.right[i] = pair
        keys = np.array([a * size + b for a, b in self.merged], np.int64)
        order = np.argsort(keys)
        self.pair_keys = keys[order]
        self.pair_ids = np.array(list(self.merged.values()), np.int64)[order]
        self.reach: dict[str, int] = {}
        for piece in self.ids:
            self.reach[piece[:2]] = max(self.reach.get(piece[:2], 1), len(piece))
        self.letters = _byte_letters()
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.solid = regex.compile(r"\S+")
        self.known: dict[str, bytes] = {}

    def greedy(self, word: str) -> list[int] | None:
        """Longest matches from left to right; None if that leads nowhere."""
        ids, reach, out, at, n = self.ids, self.reach, [], 0, len(word)
        while at < n:
            end = min(n, at + reach.get(word[at : at + 2], 1))
            while end > at and (end == n - 1 or word[at:end] not in ids):
                end -= 1
            if end == at:
                return None
            out.append(ids[word[at:end]])
            at = end
        return out

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each pair of neighbours can stand side by side.

        Undoes the merges on both sides of the border, latest first. At every
        step the pieces that touch must have no merge that would have come
        before the ones undone so far."""
        good = np.ones(len(a), bool)
        at = np.arange(len(a))
        until_a, until_b = np.full(len(a), NEVER), np.full(len(a), NEVER)
        a, b = a.astype(np.int64), b.astype(np.int64)
        while len(at):
            key = a * len(self.left) + b
            place = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            merge = np.where(self.pair_keys[place] == key, self.pair_ids[place], NEVER)
            bad = (merge < until_a) & (merge <= until_b)
            good[at[bad]] = False
            undo_a = np.where(self.left[b] < 0, True, a > b) & (self.left[a] >= 0)
            undo_b = ~undo_a & (self.left[b] >= 0)
            until_a, until_b = np.where(undo_a, a, until_a), np.where(undo_b, b, until_b)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_b, self.left[b], b)
            on = ~bad & (undo_a | undo_b)
            at, a, b, until_a, until_b = at[on], a[on], b[on], until_a[on], until_b[on]
        return good

    def merge(self, word: str) -> list[int]:
        """The merges themselves, lowest first and leftmost among equals."""
        symbols = [self.ids[c] for c in word[:-2]] + [self.ids[word[-2:]]]
        if len(symbols) > LONG_WORD:
            return self.merge_long(symbols)
        get = self.merged.get
        merges = [get(pair, NEVER) for pair in zip(symbols, symbols[1:])]
        while merges and (first := min(merges)) != NEVER:
            i = merges.index(first)
            symbols[i : i + 2] = [first]
            del merges[i]
            if i:
                merges[i - 1] = get((symbols[i - 1], first), NEVER)
            if i < len(merges):
                merges[i] = get((first, symbols[i + 1]), NEVER)
        return symbols

    def merge_long(self, symbols: list[int]) -> list[int]:
        """The same with a heap and linked neighbours, in n log n steps."""
        after, before = [*range(1, len(symbols)), -1], list(range(-1, len(symbols) - 1))
        heap = [(m, i, a, b) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if (m := self.merged.get((a, b))) is not None]
        heapq.heapify(heap)
        while heap:
            merge, i, a, b = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != a or j < 0 or symbols[j] != b:
                continue
            symbols[i], symbols[j] = merge, -1
            after[i] = after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] >= 0 and (m := self.merged.get((symbols[k], symbols[after[k]]))) is not None:
                    heapq.heappush(heap, (m, k, symbols[k], symbols[after[k]]))
        return [s for s in symbols if s >= 0]

    def spell(self, part: str) -> list[str]:
        """The words of a part of a text, normalised, in the letters of the vocabulary."""
        if part.isascii() and part.isalpha():
            return [part.lower() + MARK]
        part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
        letters = self.letters
        return ["".join([letters[b] for b in w.encode()]) + MARK for w in self.pattern.findall(part)]

    def learn(self, parts: list[str]) -> None:
        """Encode parts of texts without white space and remember them."""
        spelled = {p: self.spell(p) for p in parts}
        words = list(dict.fromkeys(w for ws in spelled.values() for w in ws))
        proposed = [self.greedy(w) for w in words]
        lengths = np.array([len(p or ()) for p in proposed], np.int64)
        flat = np.fromiter((t for p in proposed for t in p or ()), np.int64, int(lengths.sum()))
        owner = np.repeat(np.arange(len(words)), lengths)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        failing = {*owner[inside[~self.compatible(flat[inside], flat[inside + 1])]].tolist()}
        done = {w: array("i", self.merge(w) if p is None or i in failing else p).tobytes() for i, (w, p) in enumerate(zip(words, proposed))}
        self.known |= {part: done[ws[0]] if len(ws) == 1 else b"".join([done[w] for w in ws]) for part, ws in spelled.items()}

    def cut(self, text: str) -> list[str]:
        """The parts of a text between white space, special tokens apart."""
        split = self.solid.findall if any(c in text for c in SEPARATORS) else str.split
        if "<|" not in text:
            return split(text)
        return [p for k, run in enumerate(self.specials.split(text)) for p in ([run] if k % 2 else split(run))]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of every text as packed 32-bit integers."""
        cut = [self.cut(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.known |= {s: np.array([i], np.int32).tobytes() for s, i in self.special.items()}
        self.learn([p for p in {p for parts in cut for p in parts} if p not in self.known])
        return [b"".join(map(self.known.__getitem__, parts)) for parts in cut]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' spellings with spaces between."""
        return " ".join(map(self.pieces.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def loaded(definition: str) -> Bpe:
    return Bpe(definition)


#: Texts encoded together; a batch's new words are tested at once.
BATCH = 256


def tokenize(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """Add ``ids``, the token ids of every whole text, and ``decoded``, the text decoded from them.

    ``tokenizer`` is the path of a tokenizer file on the machine that plans
    the job; its content travels with the tasks. A null or empty text has no
    ids and decodes to the empty text. Special tokens' spellings in a text
    count as these tokens. Other columns and repeated rows stay as they are.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    kept = [c for c in docs.columns if c.lower() not in ("ids", "decoded")]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), whole_text(F.col(f"`{text_col}`")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(definition.value)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                part = batch.slice(at, BATCH)
                packed = bpe.encode(part.column("text").to_pylist())
                decoded = [bpe.decode(np.frombuffer(p, np.int32)) for p in packed]
                ends = np.cumsum([0] + [len(p) // 4 for p in packed], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))
                yield pa.RecordBatch.from_arrays([part.column("row"), ids, pa.array(decoded, pa.string())], ["row", "ids", "decoded"])

    schema = T.StructType([rows.schema["row"], T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])
    return rows.mapInArrow(encode, schema).select("row.*", "ids", "decoded")


def encode_documents(spark: SparkSession, src_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Length and digests of every document's encoding, and of the text decoded from it."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(table_path(src_dir, "documents")).select("doc_id", "text")
    rows = tokenize(docs.select("doc_id", F.col("text").alias("_text")), path, "_text")
    return rows.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
