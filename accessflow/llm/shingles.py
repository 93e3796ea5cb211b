"""Hashed word shingles of Arrow text columns, without a Python step per word.

A word is a run of characters other than white space (space, tab, line feed,
vertical tab, form feed, carriage return); A-Z are lower-cased. Every word gets
a 64-bit polynomial hash of its bytes, and every run of ``width`` words a hash
of its word hashes. Text with fewer words has one shingle, its whole word
sequence; null or blank text has none. Hashes depend on the text only, so they
agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
CHUNK_BYTES = 1 << 20
WORD_BASE = np.uint64(0x9E3779B97F4A7C15)
SHINGLE_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = np.array(values, dtype=np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_codes() -> np.ndarray:
    lowered = np.arange(256, dtype=np.uint64)
    lowered[65:91] += np.uint64(32)
    return mix(lowered + np.uint64(1))


BYTE_CODES = _byte_codes()
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _powers(base: np.uint64, count: int) -> np.ndarray:
    powers = np.full(max(count, 1), base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def hash_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start offset and hash of every word in an array of UTF-8 bytes."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~IS_SPACE[data]
    borders = np.flatnonzero(np.diff(inside))
    starts, lengths = borders[::2], borders[1::2] - borders[::2]
    if not len(starts):
        return starts, np.empty(0, dtype=np.uint64)
    letters = data[inside[1:-1].view(bool)]
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    terms = BYTE_CODES[letters] * _powers(WORD_BASE, int(lengths.max()))[place]
    return starts, mix(np.add.reduceat(terms, first))


def _chunk_shingles(texts: list[bytes | None], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text, end to end, and their borders."""
    texts = [text or b"" for text in texts]
    data = np.frombuffer(b" ".join(texts), dtype=np.uint8)
    begins = np.cumsum([0] + [len(text) + 1 for text in texts])
    starts, words = hash_words(data)
    first = np.searchsorted(starts, begins)
    counts = np.diff(first)
    total = np.zeros(max(len(words) - width + 1, 0), dtype=np.uint64)
    for step in range(width):
        total = total * SHINGLE_BASE + words[step:step + len(total)]
    total = mix(total)
    parts, borders = [], [0]
    for begin, count in zip(first.tolist(), counts.tolist()):
        if count >= width:
            own = np.sort(total[begin:begin + count - width + 1])
            if len(own) > 1:
                own = own[np.append(True, own[1:] != own[:-1])]
        elif count:
            whole = np.uint64(count)
            with np.errstate(over="ignore"):
                for word in words[begin:begin + count]:
                    whole = whole * SHINGLE_BASE + word
            own = mix(np.array([whole]))
        else:
            own = words[:0]
        parts.append(own)
        borders.append(borders[-1] + len(own))
    return (np.concatenate(parts) if parts else words[:0]), np.array(borders)


def shingle_sets(column: pa.Array, width: int = SHINGLE_WORDS
                 ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(row, shingles, borders)`` for chunks of about a megabyte of text.

    The set of text ``row + i`` is ``shingles[borders[i]:borders[i + 1]]``,
    sorted and distinct. A single longer text forms a chunk of its own.
    """
    texts, size, begin = [], 0, 0
    for text in column.cast(pa.large_binary()):
        value = text.as_py()
        length = len(value or b"")
        if texts and size + length > CHUNK_BYTES:
            yield begin, *_chunk_shingles(texts, width)
            begin, texts, size = begin + len(texts), [], 0
        texts.append(value)
        size += length
    if texts:
        yield begin, *_chunk_shingles(texts, width)
