"""Remember encodings of text chunks between single spaces.

The split pattern of byte-level BPE never joins characters across a space that
is followed by a non-space character: such a space starts a new token. Text can
therefore be encoded chunk by chunk, and each distinct chunk only once while it
is remembered.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

CHUNK_BORDER = re.compile(r" (?=\S)")
REMEMBERED_CHUNKS = 800_000
LONGEST_REMEMBERED = 64


class ChunkMemo(dict):
    """Encodings by chunk, each chunk taken with the space before it.

    ``encode`` takes the beginnings of texts and new chunks, and returns the bytes of each.
    About ``REMEMBERED_CHUNKS`` are kept, which bounds the memory of a worker; then the
    memory starts afresh.
    """

    def __init__(self, encode: Callable[[list[str], list[str]], list[bytes]]):
        super().__init__()
        self.encode = encode

    def encode_texts(self, texts: Sequence[str]) -> list[bytes]:
        """The joined encodings of all chunks of each text; new chunks are encoded together."""
        if len(self) > REMEMBERED_CHUNKS:
            self.clear()
        firsts, rests = [], []
        for text in texts:
            first, *rest = CHUNK_BORDER.split(text)
            firsts.append(first)
            rests.append(rest)
        new = [chunk for chunk in set().union(*rests) if chunk not in self]
        encoded = self.encode(firsts, [" " + chunk for chunk in new])
        self.update(zip(new, encoded[len(firsts):]))
        whole = [first + b"".join(map(self.__getitem__, rest)) for first, rest in zip(encoded, rests)]
        for chunk in new:
            if len(chunk) > LONGEST_REMEMBERED:
                del self[chunk]
        return whole
