"""Byte-level BPE as a transducer that emits tokens after bounded lookahead.

Merging pairs by rank looks at a whole word. The same tokens come from reading
bytes left to right, because (1) the encoding of a prefix ends in exactly one
token, and (2) two neighbouring tokens are right if and only if no earlier merge
would have bridged them. A state holds the bytes not yet decided and the last
token of every prefix of them. A token leaves the state once every way in which
a longer vocabulary token could still begin agrees on it, so the lookahead is
bounded by the longest token. States and their moves are made when first
needed and shared by all words (lazy determinisation).
"""

from __future__ import annotations

import base64
import codecs
import gc
import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from accessflow.llm.chunk_memo import ChunkMemo

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_STATES = 400_000
REMEMBERED_WORDS = 500_000
BYTES = [bytes([i]) for i in range(256)]


class State:
    """Undecided bytes, the last token of each of their prefixes, and known moves.

    ``starts`` has the place where each of those tokens starts; it may be 0, the
    end of the token ``before``. ``live`` has the places where a token may begin that
    reaches beyond the bytes read so far.
    """

    __slots__ = ("before", "pending", "last", "starts", "live", "moves", "rest")

    def __init__(self, before: int, pending: bytes, last: tuple[int, ...], starts: tuple[int, ...],
                 live: tuple[int, ...]):
        self.before, self.pending, self.last, self.starts, self.live = before, pending, last, starts, live
        self.moves: dict[int, tuple[State, bytes]] = {}
        self.rest: bytes | None = None


class Transducer:
    """Encodes single words (matches of the split pattern) with BPE ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.id_bytes = {rank: rank.to_bytes(4, "little") for rank in self.tokens}
        self.openings = {token[:n] for token in ranks for n in range(1, len(token))}
        self.parts = {rank: self._last_merge(token) for token, rank in ranks.items() if len(token) > 1}
        self.agreeing: dict[tuple[int, int], bool] = {}
        self._forget()

    def _forget(self) -> None:
        self.start = State(-1, b"", (), (), ())
        self.states: dict[tuple[int, bytes], State] = {(-1, b""): self.start}

    def _last_merge(self, token: bytes) -> tuple[int, int]:
        """The two tokens whose merge makes ``token``."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            merges = [self.ranks.get(a + b, 1 << 40) for a, b in zip(parts, parts[1:])]
            at = merges.index(min(merges))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return self.ranks[parts[0]], self.ranks[parts[1]]

    def _agree(self, left: int, right: int) -> bool:
        """Whether BPE leaves the border between two neighbouring tokens alone.

        Undo the merges on both sides of the border, latest first. At each point
        in time the tokens then touching there must not have had a merge that
        came before the next one to happen; on a tie the left pair merges first.
        """
        known = self.agreeing.get((left, right))
        if known is not None:
            return known
        a, b, until, answer = left, right, 1 << 40, True
        while True:
            bridge = self.ranks.get(self.tokens[a] + self.tokens[b])
            if bridge is not None and bridge < until:
                answer = False
                break
            whole_a, whole_b = a not in self.parts, b not in self.parts
            if whole_a and whole_b:
                break
            if not whole_a and (whole_b or a > b):
                until, a = a, self.parts[a][1]
            else:
                until, b = b + 1, self.parts[b][0]
        self.agreeing[left, right] = answer
        return answer

    def _move(self, state: State, byte: int) -> tuple[State, bytes]:
        pending, end, ranks, openings = state.pending + BYTES[byte], len(state.pending) + 1, self.ranks, self.openings
        # A token that ends here, or goes on, began at a live place or begins with this byte.
        # Only one is right, mostly the longest, so that one is tried first.
        places, reaching, begin, token = (*state.live, end - 1), [], -1, -1
        for place in places:
            suffix = pending[place:]
            if begin < 0 and suffix in ranks:
                token, previous = ranks[suffix], state.last[place - 1] if place else state.before
                if previous < 0 or self._agree(previous, token):
                    begin = place
            if suffix in openings:
                reaching.append(place)
        last, starts = (*state.last, token), (*state.starts, begin)
        # Walk back from the end and all live places to the border that they have in common.
        decided = end
        for place in reaching:
            while decided != place:
                if decided > place:
                    decided = starts[decided - 1]
                else:
                    place = starts[place - 1]
        before, emitted = state.before, b""
        if decided:
            before, emitted = last[decided - 1], self._ids(last, starts, decided)
            pending, last = pending[decided:], last[decided:]
            starts = tuple([i - decided for i in starts[decided:]])
        target = self.states.get((before, pending))
        if target is None:
            live = tuple([i - decided for i in reaching])
            target = self.states[before, pending] = State(before, pending, last, starts, live)
        return target, emitted

    def _ids(self, last: tuple[int, ...], starts: tuple[int, ...], end: int) -> bytes:
        """Ids of the first ``end`` undecided bytes, found from their end."""
        ids = b""
        while end:
            ids = self.id_bytes[last[end - 1]] + ids
            end = starts[end - 1]
        return ids

    def encode_word(self, word: bytes) -> bytes:
        """Ids of one word as little-endian 32-bit numbers."""
        whole = self.ranks.get(word)
        if whole is not None:
            return self.id_bytes[whole]
        if len(self.states) > MAX_STATES:
            self._forget()
            gc.collect()
        state, out = self.start, b""
        for byte in word:
            move = state.moves.get(byte)
            if move is None:
                move = state.moves[byte] = self._move(state, byte)
            state, emitted = move
            if emitted:
                out += emitted
        if state.rest is None:
            state.rest = self._ids(state.last, state.starts, len(state.pending))
        return out + state.rest


class WordMemo(dict):
    """Encodings of words met before, whatever stood around them."""

    def __init__(self, transducer: Transducer):
        super().__init__()
        self.transducer = transducer

    def __missing__(self, word: str) -> bytes:
        value = self.transducer.encode_word(word.encode())
        if len(word) <= 64:
            self[word] = value
        return value


class ByteBpe:
    """Encoder and decoder for whole texts with a rank file's vocabulary."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        lines = (line.split() for line in rank_file.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.transducer = Transducer(ranks)
        self.words = regex.compile(pattern)
        self.known_words = WordMemo(self.transducer)
        self.memo = ChunkMemo(self._encode_chunks)

    def _encode_chunks(self, firsts: list[str], chunks: list[str]) -> list[bytes]:
        if len(self.known_words) > REMEMBERED_WORDS:
            self.known_words.clear()
        return [b"".join(map(self.known_words.__getitem__, self.words.findall(chunk))) for chunk in firsts + chunks]

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(self.memo.encode_texts([text])[0], dtype="<u4")

    def decode_stream(self, ids: Iterable[int], tokens_per_step: int = 4096) -> Iterator[str]:
        """Decode ids step by step; a character split between tokens waits for its rest.

        Bytes that are not UTF-8 become replacement characters.
        """
        utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        for part in self.decode_bytes(list(ids), tokens_per_step):
            yield utf8.decode(part)
        yield utf8.decode(b"", final=True)

    def decode_bytes(self, ids: list[int], tokens_per_step: int = 4096) -> Iterator[bytes]:
        """The bytes that ids stand for, step by step."""
        tokens = self.transducer.tokens
        for at in range(0, len(ids), tokens_per_step):
            yield b"".join(map(tokens.__getitem__, ids[at:at + tokens_per_step]))


@lru_cache(maxsize=2)
def cached_bpe(rank_file: bytes) -> ByteBpe:
    """One encoder per worker process, kept between tasks.

    Python's cycle search would walk all remembered states again and again, so
    it is off in the worker; the transducer calls it when it forgets its states.
    """
    gc.disable()
    return ByteBpe(rank_file)


def encode_documents(documents: DataFrame, rank_path: str, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """Return ``key`` and ``ids`` (array of int) for every row; null text counts as empty."""
    rank_file, key_type = _read(rank_path), documents.schema[key].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = cached_bpe(rank_file)
        for batch in batches:
            ids = [bpe.encode(value.as_py() or "").astype(np.int32) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, type=pa.list_(pa.int32()))], names=[key, "ids"])

    return documents.select(key, text).mapInArrow(encode, f"`{key}` {key_type}, ids array<int>")


def decode_documents(encoded: DataFrame, rank_path: str, key: str = "doc_id",
                     ids: str = "ids") -> DataFrame:
    """Return ``key`` and ``text`` for rows of token ids; null ids give empty text."""
    rank_file, key_type = _read(rank_path), encoded.schema[key].dataType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = cached_bpe(rank_file)
        for batch in batches:
            texts = ["".join(bpe.decode_stream(value.as_py() or ())) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, type=pa.string())],
                                             names=[key, "text"])

    return encoded.select(key, ids).mapInArrow(decode, f"`{key}` {key_type}, text string")


def round_trip(documents: DataFrame, rank_path: str, key: str = "doc_id",
               text: str = "text") -> DataFrame:
    """Encode whole texts, decode the ids again and return digests of both.

    One row per input row: ``key, n_tokens, ids_sha256, decoded_sha256``. Null
    text counts as empty (no tokens). Ids stay inside the task, so a corpus can
    be checked without storing or moving it.
    """
    rank_file, key_type = _read(rank_path), documents.schema[key].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = cached_bpe(rank_file)
        for batch in batches:
            counts, ids_digests, text_digests = [], [], []
            for value in batch.column(1):
                ids = bpe.encode(value.as_py() or "")
                decoded = hashlib.sha256()
                for part in bpe.decode_bytes(ids.tolist()):
                    decoded.update(part)
                counts.append(len(ids))
                ids_digests.append(hashlib.sha256(ids.tobytes()).hexdigest())
                text_digests.append(decoded.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, type=pa.int64()),
                 pa.array(ids_digests, type=pa.string()), pa.array(text_digests, type=pa.string())],
                names=[key, "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select(key, text).mapInArrow(
        digest, f"`{key}` {key_type}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()
