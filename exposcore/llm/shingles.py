"""Word shingles of texts as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import hashlib
import re

import numpy as np

WORDS = 5
_rng = np.random.default_rng(20)
_LETTERS = _rng.integers(1, 2**64 - 1, 256, np.uint64)
_PLACES = _rng.integers(1, 2**64 - 1, WORDS, np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C13
_SOLID = np.ones(256, bool)
_SOLID[[32, *range(9, 14)]] = False
_SPACE = re.compile(rb"[ \x09-\x0D]|\Z")
#: Bytes of a text that are hashed at once; a longer word is hashed whole.
BLOCK = 1 << 20
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) <= n:
        size = max(1 << n.bit_length(), 4096)
        both = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            both.append(np.cumprod(table, dtype=np.uint64))
        _powers = tuple(both)
    return _powers


def _word_hashes(raw: bytes) -> np.ndarray:
    letters = np.frombuffer(raw, np.uint8)
    solid = np.zeros(len(letters) + 2, bool)
    solid[1:-1] = _SOLID[letters]
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    starts, ends = edges[::2], edges[1::2]
    powers, inverse = _power_tables(len(letters))
    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(_LETTERS[letters] * powers[: len(letters)], out=sums[1:])
    return _mix((sums[ends] - sums[starts]) * inverse[starts])


def shingle_set(text: bytes) -> np.ndarray:
    """Distinct shingles of five words in a UTF-8 text, A to Z in lower case.

    With one to four words the whole sequence is one shingle; without words
    there is none."""
    raw, at, parts = text.lower(), 0, []
    while at < len(raw):
        end = _SPACE.search(raw, min(len(raw), at + BLOCK)).start()
        parts.append(_word_hashes(raw[at:end]))
        at = end + 1
    words = np.concatenate(parts) if len(parts) > 1 else parts[0] if parts else np.zeros(0, np.uint64)
    if len(words) < WORDS:
        return _mix((words * _PLACES[: len(words)]).sum(keepdims=True) + np.uint64(len(words))) if len(words) else words
    n = len(words) - WORDS + 1
    sums = np.zeros(n, np.uint64)
    for k, place in enumerate(_PLACES):
        sums += words[k : k + n] * place
    return np.unique(_mix(sums))


def digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
