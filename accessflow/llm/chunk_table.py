"""Encode many texts at once from a compact table of text chunks met before.

The split pattern of byte-level BPE never joins characters across a space that
is followed by a non-space character: such a space starts a new token. Text can
therefore be encoded chunk by chunk. Arrow finds the distinct chunks of many
texts, looks them up and puts their encodings in place, so Python only handles
chunks that are new.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 32
# First bytes of characters that are surely no white space; of those left out some are.
OPENS_CHUNK = (np.arange(256) > SPACE) & ~np.isin(np.arange(256), [0x7F, 0xC2, 0xE1, 0xE2, 0xE3])
REMEMBERED_CHUNKS = 400_000
LONGEST_REMEMBERED = 64


def split_chunks(texts: pa.Array) -> tuple[pa.LargeStringArray, np.ndarray]:
    """The chunks of all texts, and the number of chunks before each text and in all.

    Each chunk has the space before it. A null text has none.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    opens = np.zeros(len(data) + 1, dtype=bool)
    opens[:-2] = (data[:-1] == SPACE) & OPENS_CHUNK[data[1:]]
    # A space that ends a text does not belong to the text after it.
    opens[ends[1:] - 1] = False
    opens[ends] = True
    borders = np.flatnonzero(opens)
    chunks = pa.LargeStringArray.from_buffers(len(borders) - 1, pa.py_buffer(borders), pa.py_buffer(data))
    return chunks, np.searchsorted(borders, ends)


class ChunkTable:
    """Chunks with their encodings, a few dozen bytes each.

    ``encode`` takes the beginnings of texts and other chunks, and returns the bytes
    of each. Chunks that occur more than once among the texts given together are kept.
    Above ``REMEMBERED_CHUNKS`` the table starts afresh, which bounds its memory.
    """

    def __init__(self, encode: Callable[[list[str], list[str]], list[bytes]]):
        self.encode = encode
        self._forget()

    def _forget(self) -> None:
        self.chunks, self.encodings = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def encode_texts(self, texts: pa.Array) -> list[bytes]:
        """The joined encodings of all chunks of each text."""
        if not len(texts):
            return []
        if len(self.chunks) > REMEMBERED_CHUNKS:
            self._forget()
        chunks, borders = split_chunks(texts)
        coded = chunks.dictionary_encode()
        distinct, codes = coded.dictionary, coded.indices.to_numpy()
        rows = pc.fill_null(pc.index_in(distinct, value_set=self.chunks), -1).to_numpy().astype(np.int64)
        begins = np.zeros(len(distinct), dtype=bool)
        begins[codes[borders[:-1][np.diff(borders) > 0]]] = True
        firsts, rests = np.flatnonzero((rows < 0) & begins), np.flatnonzero((rows < 0) & ~begins)
        new = np.concatenate([firsts, rests])
        encoded = pa.array(self.encode(*(distinct.take(pa.array(part)).to_numpy(zero_copy_only=False).tolist()
                                         for part in (firsts, rests))), pa.large_binary())
        rows[new] = len(self.chunks) + np.arange(len(new))
        found = pa.concat_arrays([self.encodings, encoded]).take(pa.array(rows[codes]))

        lengths = pc.binary_length(distinct).to_numpy()
        again = (np.bincount(codes, minlength=len(distinct)) > 1) & (lengths <= LONGEST_REMEMBERED)
        self.chunks = pa.concat_arrays([self.chunks, distinct.take(pa.array(new[again[new]]))])
        self.encodings = pa.concat_arrays([self.encodings, encoded.filter(pa.array(again[new]))])

        ends = np.frombuffer(found.buffers()[1], np.int64)[borders].tolist() if len(found) else [0] * len(borders)
        joined = memoryview(found.buffers()[2] or b"")
        return [bytes(joined[begin:end]) for begin, end in zip(ends, ends[1:])]
