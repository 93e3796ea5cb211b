"""Remove lines that other documents hold too, all but their first occurrence.

Most lines are unique and never leave their task. Two Bloom filters tell which
line hashes came from a second document as well; only those suspected repeats
are shuffled, as digests, to confirm them and to find the least document that
holds each. Documents then lose their confirmed repeats.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessflow.llm.seen_filter import PACKED, build_filter, pack_hashes
from accessflow.session import write_and_reread

MIN_CHARACTERS = 10
SPACES = b" \t\n\x0b\x0c\r"


def line_key(line: bytes, min_characters: int = MIN_CHARACTERS) -> bytes | None:
    """What two equal lines share: no outer white space, A-Z in lower case; null if too short."""
    key = line.strip(SPACES).lower()
    if len(key) < min_characters or (len(key) < 4 * min_characters
                                     and len(key.decode("utf-8", "replace")) < min_characters):
        return None
    return key


def _keys(text: pa.Scalar, min_characters: int) -> set[bytes]:
    lines = (text.as_py() or b"").split(b"\n")
    return {key for line in lines if (key := line_key(line, min_characters)) is not None}


def _digest(key: bytes) -> bytes:
    return hashlib.sha256(key).digest()


def suspected_repeats(documents: DataFrame, key: str, text: str, min_characters: int) -> DataFrame:
    """``digest, first, last, holders``: lines that a second document seems to hold.

    One row per line and batch of documents, with the keys of its holders in that
    batch, so a line of a third of all documents stays a few rows per task.
    """
    texts = documents.where(F.col(key).isNotNull()).select(key, F.col(text).cast("binary").alias("text"))
    key_type = documents.schema[key].dataType.simpleString()

    def hashes_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [xxhash.xxh3_64_intdigest(line) for value in batch.column(1)
                     for line in _keys(value, min_characters)]
            hashes, times = np.unique(np.array(found, np.uint64), return_counts=True)
            yield pack_hashes(hashes)
            yield pack_hashes(hashes[times > 1])

    seen_again = build_filter(texts.mapInArrow(hashes_of, PACKED), again_only=True)

    def holders_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [(row, line) for row, value in enumerate(batch.column(1))
                     for line in _keys(value, min_characters)]
            hashes = np.fromiter((xxhash.xxh3_64_intdigest(line) for _, line in lines), np.uint64, len(lines))
            holders = defaultdict(list)
            for at in np.flatnonzero(seen_again.value.may_hold(hashes)):
                row, line = lines[at]
                holders[_digest(line)].append(row)
            rows = pa.array([row for found in holders.values() for row in found], pa.int64())
            ends = np.cumsum([0, *map(len, holders.values())], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(holders), pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), batch.column(0).take(rows))],
                names=["digest", "holders"])

    found = texts.mapInArrow(holders_of, f"digest binary, holders array<{key_type}>")
    return found.select("digest", F.array_min("holders").alias("first"), F.array_max("holders").alias("last"),
                        "holders")


def drop_repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text",
                        min_characters: int = MIN_CHARACTERS) -> DataFrame:
    """Return ``key, text, n_lines, n_dropped`` for every row, ``text`` without repeated lines.

    Lines end at ``\\n``. They are equal if they differ only in outer white space
    and the case of A-Z. Lines of ``min_characters`` or more that documents with
    different keys hold stay only in the document with the least key, there as
    often as they occur. A null or empty text has one empty line. Rows that repeat
    a key are one document; rows without a key keep all lines and count for no
    other. An empty table gives an empty result.
    """
    suspects = write_and_reread(suspected_repeats(documents, key, text, min_characters), "suspected-lines")
    firsts = (suspects.groupBy("digest").agg(F.min("first").alias("kept_in"), F.max("last").alias("last"))
              .where(F.col("kept_in") != F.col("last")).select("digest", "kept_in"))
    repeats = (suspects.join(firsts, "digest").select("digest", "kept_in", F.explode("holders").alias("holder"))
               .where(F.col("holder") != F.col("kept_in"))
               .groupBy("holder").agg(F.collect_set("digest").alias("repeats")))
    rows = (documents.select(F.col(key).alias("document"), F.col(text).cast("binary").alias("text"))
            .join(repeats, F.col("document") == F.col("holder"), "left").select("document", "text", "repeats"))
    key_type = documents.schema[key].dataType.simpleString()

    def without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, dropped = [], [], []
            for value, repeats in zip(batch.column(1), batch.column(2)):
                whole, repeats = value.as_py() or b"", set(repeats.as_py() or ())
                lines = kept = whole.split(b"\n")
                if repeats:
                    keys = (line_key(line, min_characters) for line in lines)
                    kept = [line for line, line_key_ in zip(lines, keys)
                            if line_key_ is None or _digest(line_key_) not in repeats]
                texts.append(b"\n".join(kept))
                before.append(len(lines))
                dropped.append(len(lines) - len(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.binary()), pa.array(before, pa.int64()),
                 pa.array(dropped, pa.int64())], names=["document", "text", "n_lines", "n_dropped"])

    cleaned = rows.mapInArrow(without_repeats,
                              f"document {key_type}, text binary, n_lines long, n_dropped long")
    return cleaned.select(F.col("document").alias(key), F.col("text").cast("string").alias(text),
                          "n_lines", "n_dropped")
