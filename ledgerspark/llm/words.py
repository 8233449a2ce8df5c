"""Words of texts as 64-bit hashes, for operators that compare sequences of words."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest


def byte_table(replaced: dict[bytes, str]) -> bytes:
    """A translation of UTF-8 bytes: A-Z to lower case, and each group of bytes to one character."""
    table = bytearray(range(256))
    table[ord("A"):ord("Z") + 1] = range(ord("a"), ord("z") + 1)
    for group, character in replaced.items():
        for byte in group:
            table[byte] = ord(character)
    return bytes(table)


def word_hashes(text: bytes | None, table: bytes) -> np.ndarray:
    """Hashes of a text's words, where ``table`` turns whatever separates words into spaces."""
    words = (text or b"").translate(table).split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def chain(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of sequences that go on with one more word each."""
    return (before ^ (before >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + word
