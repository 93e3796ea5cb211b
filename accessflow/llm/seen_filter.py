"""Bloom filters of hashes seen once and seen again, built across all tasks.

The filters have a fixed number of bits, cut into segments by the upper bits of
a hash. Map tasks send packed 32-bit rests of their hashes to the segment, never
whole bitmaps, and each segment is filled on its own. What reaches the driver
and every worker is one bitmap of at most ``FILTER_BITS`` bits, whatever the size
of the corpus. A fuller filter passes more hashes that need not pass, and never
stops one that must.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

SEGMENTS = 4096
SEGMENT_BITS = 1 << 17
FILTER_BITS = SEGMENTS * SEGMENT_BITS  # 64 MB
PROBES = 3
PACKED = "segment int, rests binary"


def pack_hashes(hashes: np.ndarray) -> pa.RecordBatch:
    """Rows of ``PACKED`` for 64-bit hashes, one per segment that any of them falls in."""
    hashes = np.sort(hashes)
    segments, rests = (hashes >> np.uint64(52)).astype(np.int32), hashes.astype(np.uint32)
    borders = np.flatnonzero(np.diff(segments, prepend=-1, append=SEGMENTS))
    return pa.RecordBatch.from_arrays(
        [pa.array(segments[borders[:-1]]),
         pa.array([rests[a:b].tobytes() for a, b in zip(borders, borders[1:])], type=pa.binary())],
        names=["segment", "rests"])


def _probes(rests: np.ndarray) -> np.ndarray:
    """Bit places of each hash within its segment, one row per probe."""
    step = (rests >> np.uint32(15)) | np.uint32(1)
    return (rests + np.arange(PROBES, dtype=np.uint32)[:, None] * step) % np.uint32(SEGMENT_BITS)


def _fill(batches: Iterator[pa.RecordBatch], again_only: bool) -> Iterator[pa.RecordBatch]:
    current, once, again = None, np.zeros(0, bool), np.zeros(0, bool)

    def finished() -> pa.RecordBatch:
        bits = again if again_only else once
        return pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([np.packbits(bits).tobytes()])],
                                          names=["segment", "rests"])

    for batch in batches:
        for segment, rests in zip(batch.column(0).to_pylist(), batch.column(1)):
            if segment != current:
                if current is not None:
                    yield finished()
                current, once, again = segment, np.zeros(SEGMENT_BITS, bool), np.zeros(SEGMENT_BITS, bool)
            at = _probes(np.frombuffer(rests.as_buffer(), np.uint32))
            again[at[:, once[at].all(axis=0)]] = True
            once[at] = True
    if current is not None:
        yield finished()


class SeenFilter:
    """One bitmap for all segments; tests hashes in bulk. It travels compressed."""

    def __init__(self, segments: np.ndarray, bitmaps: np.ndarray):
        self._bits = np.zeros((SEGMENTS, SEGMENT_BITS // 8), np.uint8)
        self._bits[segments] = bitmaps

    def __getstate__(self):
        return zlib.compress(self._bits, 1)

    def __setstate__(self, packed: bytes):
        self._bits = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(SEGMENTS, -1)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        segments, at = (hashes >> np.uint64(52)).astype(np.int64), _probes(hashes.astype(np.uint32))
        return ((self._bits[segments, at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1).all(axis=0)


def build_filter(packed: DataFrame, again_only: bool) -> Broadcast[SeenFilter]:
    """Merge rows of ``PACKED`` into one filter on all workers.

    With ``again_only`` a hash passes when it came in two or more rows: the first
    filter remembers it once, the second from the next time on.
    """
    filled = (packed.repartition("segment").sortWithinPartitions("segment")
              .mapInArrow(lambda batches: _fill(batches, again_only), PACKED))
    rows = filled.collect()
    bitmaps = np.frombuffer(b"".join(row["rests"] for row in rows), np.uint8).reshape(
        len(rows), SEGMENT_BITS // 8)
    segments = np.array([row["segment"] for row in rows], np.int64)
    return packed.sparkSession.sparkContext.broadcast(SeenFilter(segments, bitmaps))
