"""Counts of greedy word pieces from one linear pass over each word.

Longest-match-first splitting takes the longest vocabulary piece at the start of
a word, then goes on behind it. Done naively it reads letters again and again.
Here all pieces form a trie. Where the trie has no edge for the next letter, a
failure link leads to the node of what is left after the pieces that can now be
taken for certain, and the node knows how many those are. So every letter is read
once and no piece is ever built.
"""

from __future__ import annotations

import gc
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

WORD_START = "▁"
REMEMBERED_WORDS = 800_000


class PieceCounter:
    """Counts greedy pieces of words; a word starts with ``WORD_START``.

    A character that starts no piece counts as its UTF-8 bytes, as vocabularies
    with byte fallback have it.
    """

    def __init__(self, pieces: Iterable[str]):
        pieces = {piece for piece in pieces if piece}
        # A single character can always be taken: as a piece or as its bytes.
        alphabet = {letter for piece in pieces for letter in piece}
        self.edges: list[dict[str, int]] = [{}]
        taken: list[int] = [0]  # pieces that the node's whole string counts as, or 0
        for piece in sorted(pieces | alphabet):
            node = 0
            for letter in piece:
                if letter not in self.edges[node]:
                    self.edges[node][letter] = len(self.edges)
                    self.edges.append({})
                    taken.append(0)
                node = self.edges[node][letter]
            taken[node] = 1 if piece in pieces else len(piece.encode())
        self._link(taken)
        self.counts: dict[str, int] = {}

    def _link(self, taken: list[int]) -> None:
        size = len(self.edges)
        self.fail, self.popped, self.finish = [0] * size, [0] * size, [0] * size
        level = [0]
        while level:
            below = []
            for node in level:
                for letter, child in self.edges[node].items():
                    below.append(child)
                    if taken[child]:
                        self.popped[child] = taken[child]
                    else:
                        # Not a piece itself: take what its start gives, then go
                        # on from there until the letter fits.
                        place, count = self.fail[node], self.popped[node]
                        while letter not in self.edges[place]:
                            count += self.popped[place]
                            place = self.fail[place]
                        self.fail[child], self.popped[child] = self.edges[place][letter], count
                    self.finish[child] = self.popped[child] + self.finish[self.fail[child]]
            level = below

    def count(self, word: str) -> int:
        """Number of greedy pieces of one word."""
        edges, fail, popped = self.edges, self.fail, self.popped
        node = total = 0
        for letter in word:
            while letter not in edges[node]:
                if not node:
                    total += len(letter.encode())
                    break
                total += popped[node]
                node = fail[node]
            else:
                node = edges[node][letter]
        return total + self.finish[node]

    def count_text(self, text: str) -> tuple[int, int]:
        """Words and pieces of a text; frequent words are counted once and remembered."""
        words, counts, total = text.split(), self.counts, 0
        if len(counts) > REMEMBERED_WORDS:
            counts.clear()
        for word in words:
            known = counts.get(word)
            if known is None:
                known = counts[word] = self.count(WORD_START + word)
            total += known
        return len(words), total


def load_pieces(model_file: str) -> tuple[str, ...]:
    """Ordinary pieces of a SentencePiece model, without control and byte pieces."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return tuple(model.id_to_piece(i) for i in range(model.get_piece_size())
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))


@lru_cache(maxsize=2)
def cached_counter(pieces: tuple[str, ...]) -> PieceCounter:
    """One automaton per worker process, kept between tasks."""
    counter = PieceCounter(pieces)
    gc.freeze()
    return counter


def count_tokens(documents: DataFrame, pieces: tuple[str, ...], key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Return ``key, n_words, n_tokens`` for the whole text of every row.

    Words are separated by Unicode white space. Null and blank texts have no
    words and no tokens. Repeated rows stay; other columns are dropped.
    """
    key_type = documents.schema[key].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = cached_counter(pieces)
        for batch in batches:
            counts = [counter.count_text(value.as_py() or "") for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([c[0] for c in counts], type=pa.int64()),
                 pa.array([c[1] for c in counts], type=pa.int64())],
                names=[key, "n_words", "n_tokens"])

    return documents.select(key, text).mapInArrow(
        count, f"`{key}` {key_type}, n_words long, n_tokens long")
