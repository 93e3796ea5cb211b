"""Cut an ordered backlog into runs of limited size, without one task walking through all of it.

Each export joins the latest run if it still fits there; otherwise it opens the
next one. So where a run begins depends on everything before it. Here the ordered
backlog is cut into blocks. All that a block needs to know of the earlier ones is how
full the latest run is, and that only decides how many of its first exports still
join that run. For each such number a block states how many runs it opens and how
full the last one is. One pass over these short statements carries the runs from block
to block; then every block numbers its own exports.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessflow.session import write_and_reread

STATEMENT = "role string, block int, size int, taken array<long>, opened array<long>, filled array<long>"
ENTRY = "role string, block int, joining int, run long"


def next_openings(ends: np.ndarray, limit: int) -> np.ndarray:
    """For a run opened at each export, the place of the one that opens the run after it.

    ``ends`` has the running total of rows, from 0 before the first export.
    """
    places = np.arange(1, len(ends))
    return np.maximum(places, np.searchsorted(ends[1:], ends[:-1] + limit, side="right"))


def plan_runs(exports: DataFrame, order: list[str], limit: int) -> DataFrame:
    """Add ``run``, numbered from 1 per ``role``, to exports taken in ``order``.

    A run holds at most ``limit`` of ``rows``, which must be 1 or more; a larger export
    has a run to itself. ``order`` must tell all exports of a role apart.
    """
    names = exports.columns

    def running_ends(block: pd.DataFrame) -> np.ndarray:
        return np.append(0, np.cumsum(block["rows"].to_numpy(np.int64)))

    def state(block: pd.DataFrame) -> pd.DataFrame:
        ends = running_ends(block.sort_values(order))
        size, following = len(block), next_openings(ends, limit).tolist()
        opened, filled = [0] * (size + 1), [0] * (size + 1)
        for at in range(size - 1, -1, -1):
            after = following[at]
            opened[at] = opened[after] + 1
            filled[at] = filled[after] if after < size else int(ends[size] - ends[at])
        # At most ``limit`` exports can join a run of an earlier block, as each has a row.
        joining = int(np.searchsorted(ends, limit, side="right"))
        return pd.DataFrame({"role": block["role"].iloc[:1], "block": block["block"].iloc[:1], "size": size,
                             "taken": [ends[:joining]], "opened": [opened[:joining]], "filled": [filled[:joining]]})

    def carry(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        role, run, full = None, 0, limit
        for batch in batches:
            entries = []
            for block in batch.itertuples():
                if block.role != role:
                    role, run, full = block.role, 0, limit
                joining = max(0, int(np.searchsorted(block.taken, limit - full, side="right")) - 1)
                entries.append((role, block.block, joining, run))
                run += int(block.opened[joining])
                full = int(block.filled[joining]) if joining < block.size else full + int(block.taken[joining])
            yield pd.DataFrame(entries, columns=["role", "block", "joining", "run"])

    def number(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(order)
        following = next_openings(running_ends(block), limit)
        openings, at = [], int(block["joining"].iloc[0])
        while at < len(block):
            openings.append(at)
            at = int(following[at])
        runs = np.searchsorted(openings, np.arange(len(block)), side="right") + block["run"].iloc[0]
        return block.assign(run=runs.astype(np.int64))[[*names, "run"]]

    blocks = write_and_reread(
        exports.repartitionByRange("role", *order).withColumn("block", F.spark_partition_id()), "ordered-exports")
    statements = write_and_reread(blocks.groupBy("role", "block").applyInPandas(state, STATEMENT), "run-statements")
    entries = statements.repartition(1).sortWithinPartitions("role", "block").mapInPandas(carry, ENTRY)
    columns = ", ".join(f"`{name}` {kind}" for name, kind in exports.dtypes)
    return (blocks.join(entries, ["role", "block"]).groupBy("role", "block")
            .applyInPandas(number, f"{columns}, run long"))
