"""Best-fit packing of tokenized documents, planned on counts of lengths.

The plan needs only how many pieces there are of each length, at most as many
numbers as a sequence has tokens. Best-fit decreasing runs over those counts on
the driver and yields slots: "pieces number a to b of length n go to sequences
c and following". Pieces then take their slots by a join on their rank within
their length. Neither side grows with the number of documents per task.
"""

from __future__ import annotations

import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accessflow.llm.chunk_table import ChunkTable
from accessflow.session import write_and_reread

SEQUENCE_TOKENS = 2048
RANK_BUCKETS = 256
BYTES_AT_ONCE = 4 << 20
CHUNKS_AT_ONCE = 100
SLOT = "length long, first_rank long, pieces long, per_sequence long, first_sequence long, base long"


@lru_cache(maxsize=2)
def cached_tokenizer(model: bytes) -> ChunkTable:
    """One tokenizer per worker process with the chunks that it has met, kept between tasks."""
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.encode_special_tokens = True
    # Each character of a byte-level token stands for one byte of text.
    token_bytes = np.zeros(tokenizer.get_vocab_size(), dtype=np.int64)
    for token, number in tokenizer.get_vocab().items():
        token_bytes[number] = len(token)

    def encode(firsts: list[str], chunks: list[str]) -> list[bytes]:
        """Encode ``chunks`` joined to longer texts, which costs less, and cut the ids at their borders."""
        groups = [chunks[at:at + CHUNKS_AT_ONCE] for at in range(0, len(chunks), CHUNKS_AT_ONCE)]
        found = tokenizer.encode_batch_fast(firsts + ["".join(group) for group in groups], add_special_tokens=False)
        encoded = [array("I", encoding.ids).tobytes() for encoding in found]
        ids = b"".join(encoded[len(firsts):])
        del encoded[len(firsts):]
        token_ends = np.cumsum(token_bytes[np.frombuffer(ids, dtype="<u4")])
        chunk_ends = np.cumsum(pc.binary_length(pa.array(chunks, pa.large_string())).to_numpy())
        begin = 0
        for end in (4 * np.searchsorted(token_ends, chunk_ends, side="right")).tolist():
            encoded.append(ids[begin:end])
            begin = end
        return encoded

    return ChunkTable(encode)


def text_groups(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Runs of texts of about ``BYTES_AT_ONCE`` with the row where each begins."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64)
    group = np.cumsum(sizes) // BYTES_AT_ONCE
    borders = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
    for begin, end in zip(borders, borders[1:]):
        yield begin, texts.slice(begin, end - begin)


def tokenize_pieces(documents: DataFrame, tokenizer_file: str, key: str = "doc_id",
                    text: str = "text", end_id: int = 0, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize whole texts, append ``end_id`` and cut what is longer than ``limit``.

    Returns ``key, piece, start, length, ids_crc32``. The remainder of a long
    document comes first, full pieces follow. A null text counts as empty and
    gives the single token ``end_id``.
    """
    # The tokenizer file travels with the tasks, since only Spark's inputs are
    # sure to be readable on the executors.
    with open(tokenizer_file, "rb") as file:
        model = file.read()
    key_type = documents.schema[key].dataType.simpleString()

    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = cached_tokenizer(model)
        for batch in batches:
            rows = []
            for at, texts in text_groups(batch.column(1)):
                for row, ids in enumerate(table.encode_texts(texts), at):
                    ids += end
                    size = len(ids) // 4
                    borders = [0, *range((size - 1) % limit + 1, size + 1, limit)]
                    for piece, (start, stop) in enumerate(zip(borders, borders[1:])):
                        rows.append((row, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
            row, *columns = np.array(rows, dtype=np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(columns[0].astype(np.int32)),
                 *map(pa.array, columns[1:])],
                names=[key, "piece", "start", "length", "ids_crc32"])

    return documents.select(key, text).mapInArrow(
        cut, f"`{key}` {key_type}, piece int, start long, length long, ids_crc32 long")


def plan_slots(counts: dict[int, int], limit: int = SEQUENCE_TOKENS) -> list[tuple[int, ...]]:
    """Best-fit decreasing over ``{length: pieces}``.

    Sequences with equal free space are one group, and equal pieces fill a group
    at once, so the work depends on the number of lengths, not of pieces. Returns
    rows of ``SLOT``: pieces ``first_rank`` and following of a length go
    ``per_sequence`` to each sequence from ``first_sequence`` on, from offset
    ``base``.
    """
    slots: list[tuple[int, ...]] = []
    groups: list[tuple[int, int, int]] = []  # free tokens, first sequence, sequences
    sequences = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(groups, (length, 0, 0))
            if at == len(groups):
                opened = -(-left // (limit // length))
                groups.append((limit, sequences, opened))
                sequences += opened
            free, first, size = groups.pop(at)
            each = min(free // length, left)
            used = min(size, left // each)
            slots.append((length, rank, used * each, each, first, limit - free))
            rank, left = rank + used * each, left - used * each
            if free > each * length:
                insort(groups, (free - each * length, first, used))
            if size > used:
                insort(groups, (free, first + used, size - used))
    return slots


def pack_pieces(pieces: DataFrame, key: str = "doc_id", limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``limit`` tokens.

    ``pieces`` must be a stored table with ``key, piece, length``: it is read
    once to count lengths and once to place the pieces. Ranks are numbered in
    ``RANK_BUCKETS`` buckets per length, so that a length shared by a third of
    all pieces does not gather in one task. Repeated rows are placed each on
    their own; an empty table gives an empty result.
    """
    spark = pieces.sparkSession
    bucket = F.pmod(F.xxhash64(key, "piece"), F.lit(RANK_BUCKETS)).cast("int")
    pieces = pieces.withColumn("bucket", bucket)
    counts = pieces.groupBy("length", "bucket").count()
    totals = counts.groupBy("length").agg(F.sum("count").alias("n")).collect()
    slots = spark.createDataFrame(plan_slots({r["length"]: r["n"] for r in totals}, limit), SLOT)

    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0))
                           .alias("first"))
    within = Window.partitionBy("length", "bucket").orderBy(key, "piece", "ids_crc32")
    ranked = (pieces.withColumn("row", F.row_number().over(within))
              .join(firsts, ["length", "bucket"])
              .withColumn("rank", F.col("first") + F.col("row") - 1))
    slot = F.col("rank") - F.col("first_rank")
    return (ranked.join(F.broadcast(slots), "length")
            .where((slot >= 0) & (slot < F.col("pieces")))
            .withColumn("sequence_id", F.col("first_sequence") + F.floor(slot / F.col("per_sequence")))
            .withColumn("offset", F.col("base") + slot % F.col("per_sequence") * F.col("length"))
            .select(key, "piece", "start", "length", "ids_crc32", "sequence_id", "offset"))


def pack_documents(documents: DataFrame, tokenizer_file: str, key: str = "doc_id",
                   text: str = "text", end_id: int = 0, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize, cut and pack whole documents; one row per piece.

    The pieces are written to the shared folder first, so texts are tokenized
    once and a lost executor repeats only its own tasks.
    """
    pieces = tokenize_pieces(documents, tokenizer_file, key, text, end_id, limit)
    return pack_pieces(write_and_reread(pieces, "pieces"), key, limit)
