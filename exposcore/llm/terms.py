"""Terms of texts for matching across documents, and the items looked up in them.

A term is a run of letters, digits and characters beyond ASCII, with A to Z
in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposcore.llm.words import whole_text

_PLAIN = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
_TABLE = bytes(c if c in _PLAIN else ord(" ") for c in bytes(range(256)).lower())
#: The same runs in a text as written.
PATTERN = r"[0-9A-Za-z\x80-\U0010FFFF]+"


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return text.translate(_TABLE).split()


def item_blocks(items: DataFrame, id_col: str, text_col: str, most_bytes: int) -> Iterator[list[tuple[int, list[bytes]]]]:
    """Id and terms of all items, in blocks of about ``most_bytes`` of text.

    One block at a time is brought to the driver, so that whatever is sent
    to the executors has a bounded size. Items without an id or terms are
    left out; equal rows count once."""
    items = items.select(F.col(f"`{id_col}`").cast("long").alias("item"), whole_text(F.col(f"`{text_col}`")).alias("text")).filter("item is not null").distinct()
    blocks = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // most_bytes) + 1
    for k in range(blocks):
        part = items if blocks == 1 else items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k)
        rows = sorted((r["item"], terms(r["text"].encode())) for r in part.toLocalIterator())
        yield [(item, words) for item, words in rows if words]
