"""Approximate nearest neighbours with a forest of random-projection trees.

Each tree halves space by hyperplanes between two sampled vectors, at the median
of the sample. A query walks all trees through one priority queue: the side on
its own side of a plane comes first, the other side waits with its distance to
the plane. The leaves met first give the candidates, which are then ranked by
their exact distance. The forest is fitted on a bounded sample; every vector is
indexed, and the rows of a leaf are spread over tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000
LEAF_SAMPLE = 40
TREES = 6
LEAVES_PER_QUERY = 360
SPARE = 12
CELL_ROWS = 4_000
FOUND = "query_id long, vec_id long, score double"


class Forest:
    """Complete binary trees in heap order; node i has the children 2i+1 and 2i+2."""

    def __init__(self, sample: np.ndarray, trees: int = TREES, leaf_rows: int = LEAF_SAMPLE,
                 seed: int = 7):
        self.depth = max(0, int(np.ceil(np.log2(max(1, len(sample)) / leaf_rows))))
        inner = 2 ** self.depth - 1
        self.planes = np.zeros((trees, inner, sample.shape[1]), dtype=np.float32)
        self.offsets = np.zeros((trees, inner), dtype=np.float32)
        random = np.random.default_rng(seed)
        for tree in range(trees):
            rows = {0: np.arange(len(sample))}
            for node in range(inner):
                own = rows.pop(node)
                a, b = sample[random.choice(own if len(own) else len(sample), 2)]
                plane = a - b
                norm = np.linalg.norm(plane)
                plane = plane / norm if norm else random.standard_normal(len(a)) / len(a) ** 0.5
                sides = sample[own] @ plane
                self.planes[tree, node] = plane
                self.offsets[tree, node] = np.median(sides) if len(own) else 0
                right = sides > self.offsets[tree, node]
                rows[2 * node + 1], rows[2 * node + 2] = own[~right], own[right]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of every vector in every tree, as an array of (vectors, trees)."""
        found = np.zeros((len(vectors), len(self.planes)), dtype=np.int32)
        for tree, (planes, offsets) in enumerate(zip(self.planes, self.offsets)):
            for _ in range(self.depth):
                node = found[:, tree]
                side = np.einsum("ij,ij->i", vectors, planes[node]) > offsets[node]
                found[:, tree] = 2 * node + 1 + side
        return found

    def search(self, vector: np.ndarray, leaves: int) -> list[tuple[int, int]]:
        """The first ``leaves`` leaves of all trees, by distance to the planes crossed."""
        inner = self.planes.shape[1]
        sides = self.planes @ vector - self.offsets
        queue, found = [(0.0, tree, 0) for tree in range(len(self.planes))], []
        while queue and len(found) < leaves:
            crossed, tree, node = heapq.heappop(queue)
            while node < inner:
                side = sides[tree, node]
                near = 2 * node + 1 + int(side > 0)
                heapq.heappush(queue, (crossed + float(side) ** 2, tree, 4 * node + 3 - near))
                node = near
            found.append((tree, node))
        return found


def _usable(vector: Column) -> Column:
    """Neither null nor zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def nearest_in_cell(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest rows of one cell for each query, by exact distance.

    A matrix product ranks roughly; distances of the best ``2 * k + SPARE`` are
    then computed from the differences, so rounding cannot change the result.
    """
    if queries.empty or rows.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    ids = rows["vec_id"].to_numpy()
    vectors = np.stack(rows["vector"]).astype(np.float64)
    asked = queries["query_id"].to_numpy()
    points = np.stack(queries["vector"]).astype(np.float64)
    rough = np.einsum("ij,ij->i", vectors, vectors) - 2 * (points @ vectors.T)
    rough[asked[:, None] == ids] = np.inf
    kept = min(2 * k + SPARE, len(ids))
    near = np.argpartition(rough, kept - 1, axis=1)[:, :kept]
    score = np.sqrt(((vectors[near] - points[:, None]) ** 2).sum(axis=2))
    score[asked[:, None] == ids[near]] = np.inf
    order = np.lexsort((ids[near], score), axis=1)[:, :k]
    near, score = np.take_along_axis(near, order, 1), np.take_along_axis(score, order, 1)
    found = pd.DataFrame({"query_id": np.repeat(asked, near.shape[1]), "vec_id": ids[near].ravel(),
                          "score": score.ravel()})
    return found[np.isfinite(found["score"])]


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id",
                       vector: str = "embedding", trees: int = TREES,
                       leaves_per_query: int = LEAVES_PER_QUERY) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for the rows that ``is_query`` selects.

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller id and a query never finds its own row. Vectors that are null, zero
    or hold a null or non-finite component take no part, nor do those of another
    length than most. Of equal vectors only the ``k + 1`` with the smallest ids
    are searched: no query's nearest can include more. The forest comes from at
    most ``SAMPLE_ROWS`` vectors; its leaves are split into cells of about
    ``CELL_ROWS`` rows, so a larger table gives more cells, not larger ones.
    ``leaves_per_query`` trades time for recall: vectors without structure need
    many leaves, vectors in tight groups few.
    """
    spark, kind = vectors.sparkSession, vectors.schema[vector].dataType.simpleString()
    usable = (vectors.select(F.col(key).cast("long").alias("vec_id"),
                             F.col(vector).alias("vector"),
                             is_query.alias("is_query"))
              .where(_usable(F.col("vector")) & F.col("vec_id").isNotNull()))
    lengths = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1)
    length = lengths.first()
    if length is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("vector") == length["n"])
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").toArrow()
    forest = Forest(_matrix(sample.column(0).combine_chunks()).astype(np.float32), trees)
    salts = max(1, -(-length["count"] // (CELL_ROWS << forest.depth)))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = forest.leaves(_matrix(batch.column(1)).astype(np.float32))
                for tree in range(trees):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(leaves), tree, dtype=np.int32)), pa.array(leaves[:, tree]),
                         batch.column(0), batch.column(1)], names=["tree", "leaf", "vec_id", "vector"])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, query in enumerate(_matrix(batch.column(1)).astype(np.float32)
                                        if batch.num_rows else ()):
                places = np.array(forest.search(query, leaves_per_query), dtype=np.int32)
                same = pa.array(np.full(len(places), row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(places[:, 0]), pa.array(places[:, 1]), batch.column(0).take(same),
                     batch.column(1).take(same)], names=["tree", "leaf", "query_id", "vector"])

    copies = Window.partitionBy("vector").orderBy("vec_id")
    kept = (usable.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
            .select("vec_id", "vector"))
    indexed = (kept.mapInArrow(index, f"tree int, leaf int, vec_id long, vector {kind}")
               .withColumn("salt", F.pmod(F.xxhash64("vec_id"), F.lit(salts)).cast("int")))
    probes = (usable.where("is_query").select("vec_id", "vector")
              .mapInArrow(probe, f"tree int, leaf int, query_id long, vector {kind}")
              .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))))
    cell = ["tree", "leaf", "salt"]
    found = (probes.groupBy(cell).cogroup(indexed.groupBy(cell))
             .applyInPandas(lambda q, v: nearest_in_cell(q, v, k), FOUND)
             .groupBy("query_id", "vec_id").agg(F.min("score").alias("score")))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
