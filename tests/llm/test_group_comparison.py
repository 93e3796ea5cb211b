"""Comparison of groups of similar sets, without a Spark session."""

from __future__ import annotations

import tracemalloc
from fractions import Fraction

import numpy as np
import pyarrow as pa

from accessflow.llm.near_duplicates import compare_groups


class Rows:
    """Stands in for a table and hands back the function that its partitions go through."""

    def __getattr__(self, name):
        return lambda first, *rest: first if name == "mapInArrow" else self


def test_a_large_group_gives_each_pair_once_in_little_memory():
    members, signatures = 1_000, 3
    ids = np.arange(members) * 7 - 1_000
    batches = [pa.RecordBatch.from_pydict({
        "anchor": np.zeros(members, np.int64), "block": np.zeros(members, np.int32),
        "signature": np.full(members, signature), "set_id": ids, "component": ids,
        "n_shingles": np.full(members, 30), "sketch": [b"\1" * 8] * members}) for signature in range(signatures)]
    compare = compare_groups(Rows(), Fraction(80, 100))
    tracemalloc.start()
    found = pa.Table.from_batches(compare(iter(batches)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    pairs = set(zip(found["u"].to_pylist(), found["v"].to_pylist()))
    assert len(found) == len(pairs) == members * (members - 1) // 2
    assert all(u < v for u, v in pairs)
    assert peak < 60e6
