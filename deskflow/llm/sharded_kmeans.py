"""Lloyd's clustering with the dimensions of the vectors dealt out to shards.

A shard holds some columns of a chunk of vectors and needs only those columns of
the centroids. Its partial distances are exact integers; adding up the shards of
a chunk gives each vector's distances and its nearest centroid. The assignments
go back to the shards, and each updates its own columns of the centroids. Shards
are stored once, bucketed, and stay where they are: only partial distances and
assignments move.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.llm.components import sorted_groups
from deskflow.llm.workers import map_batches
from deskflow.session import run_folder
from deskflow.sources.runs import written

LARGEST = 1 << 27   # components stay below this, so that a distance fits 64 bits
ASSIGNED = "chunk bigint, ids binary, clusters binary, distances binary"


@dataclass
class Clusters:
    """(id, cluster, distance) of every vector, and the integer centroids."""

    assigned: DataFrame
    centroids: list[list[int]]


def whole_numbers(vectors: DataFrame, id_col: str, vector_col: str, width: int, scale: int) -> DataFrame:
    """Usable vectors as (id, vector) with each component times ``scale``, rounded down."""
    scaled = F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.floor(x * scale))
    usable = F.col(id_col).isNotNull() & (F.size(vector_col) == width) & F.forall(
        F.col(vector_col).cast("array<double>"), lambda x: F.coalesce(F.abs(x * scale) < LARGEST, F.lit(False)))
    return vectors.where(usable).select(F.col(id_col).cast("bigint").alias("id"), scaled.alias("vector"))


def store_shards(numbers: DataFrame, width: int, columns: int) -> DataFrame:
    """Vectors as rows (shard, chunk, ids, part), bucketed by shard and chunk.

    A chunk is one Arrow batch of vectors; ``part`` holds its components in the
    shard's columns as 32-bit integers.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 33
        for batch in batches:
            if batch.num_rows:
                values = batch.column(1).flatten().to_numpy().reshape(-1, width).astype(np.int32)
                ids = batch.column(0).to_numpy(zero_copy_only=False).tobytes()
                parts = [values[:, a:a + columns].tobytes() for a in range(0, width, columns)]
                yield pa.RecordBatch.from_pydict({"shard": range(len(parts)), "chunk": [chunk] * len(parts),
                                                  "ids": [ids] * len(parts), "part": parts})
                chunk += 1

    spark = numbers.sparkSession
    name, buckets = f"shards_{uuid.uuid4().hex}", int(spark.conf.get("spark.sql.shuffle.partitions"))
    (map_batches(numbers, cut, "shard bigint, chunk bigint, ids binary, part binary")
     .repartition(buckets, "shard", "chunk").write.bucketBy(buckets, "shard", "chunk").sortBy("shard", "chunk")
     .option("path", run_folder(spark, "vector-shards")).saveAsTable(name))
    return spark.table(name)


def assign(shards: DataFrame, centroids: np.ndarray, columns: int) -> DataFrame:
    """The nearest centroid of every vector, as one row of ``ASSIGNED`` per chunk.
    Of equally near centroids the first counts."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, chunk, ids, part in zip(*(column.to_pylist() for column in batch.columns)):
                slice_ = centroids[:, shard * columns:(shard + 1) * columns]
                values = np.frombuffer(part, np.int32).reshape(-1, slice_.shape[1]).astype(np.int64)
                apart = (values ** 2).sum(1)[:, None] - 2 * values @ slice_.T + (slice_ ** 2).sum(1)
                yield pa.RecordBatch.from_pydict({"chunk": [chunk], "ids": [ids], "apart": [apart.tobytes()]})

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, 1):
            apart = sum(np.frombuffer(part, np.int64) for part in group.column("apart").to_pylist())
            apart = apart.reshape(-1, len(centroids))
            nearest = apart.argmin(1)
            yield pa.RecordBatch.from_pydict({
                "chunk": [group.column("chunk")[0].as_py()], "ids": [group.column("ids")[0].as_py()],
                "clusters": [nearest.astype(np.int32).tobytes()],
                "distances": [apart[np.arange(len(apart)), nearest].tobytes()]})

    partial = map_batches(shards.select("shard", "chunk", "ids", "part"), measure, "chunk bigint, ids binary, apart binary")
    return written(partial.repartition("chunk").sortWithinPartitions("chunk").mapInArrow(choose, ASSIGNED), "assigned-vectors")


def update(shards: DataFrame, assigned: DataFrame, centroids: np.ndarray, columns: int) -> np.ndarray:
    """Centroids moved to the means of their vectors, rounded down; a centroid
    without vectors stays. Each shard sums its own columns."""
    count, width = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((width, count), np.int64), np.zeros((width, count), np.int64)
        for batch in batches:
            for shard, part, clusters in zip(*(column.to_pylist() for column in batch.columns)):
                nearest = np.frombuffer(clusters, np.int32)
                values = np.frombuffer(part, np.int32).reshape(len(nearest), -1)
                own = slice(shard * columns, shard * columns + values.shape[1])
                held = np.arange(count) == nearest[:, None]
                sums[own] += values.T.astype(np.int64) @ held
                sizes[own] += held.sum(0)
        column, cluster = np.nonzero(sizes)
        yield pa.RecordBatch.from_pydict({"column": column, "cluster": cluster, "total": sums[column, cluster],
                                          "vectors": sizes[column, cluster]})

    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit((width - 1) // columns).cast("bigint")))
    sent = assigned.select("chunk", "clusters", every.alias("shard"))
    held = shards.join(sent, ["shard", "chunk"]).select("shard", "part", "clusters")
    means = map_batches(held, add, "column bigint, cluster bigint, total bigint, vectors bigint").groupBy(
        "column", "cluster").agg(F.sum("total").alias("total"), F.sum("vectors").alias("vectors"))
    moved = centroids.copy()
    for row in means.collect():  # one number per centroid and dimension
        moved[row.cluster, row.column] = row.total // row.vectors
    return moved


def cluster(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", *, width: int = 64,
            scale: int = 64, clusters: int = 16, rounds: int = 3, columns: int = 16, seed: int = 1) -> Clusters:
    """Cluster all vectors of ``width`` components around ``clusters`` centroids.

    Components count as integers, times ``scale`` and rounded down, so results are
    exact and do not depend on how rows are dealt out. The first centroids are the
    vectors whose ``seed`` and id have the smallest hashes. After ``rounds`` rounds
    every vector is assigned once more.

    Vectors that are null, of another width, or hold null or non-finite values are
    left out; so are those with a component of 2^27 / ``scale`` or more, whose
    distances would not fit, and rows without an id. Fewer vectors than ``clusters`` make fewer clusters.
    Repeated rows count as often as they stand there. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    numbers = written(whole_numbers(vectors, id_col, vector_col, width, scale), "whole-vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = numbers.orderBy(drawn, "vector").limit(clusters).collect()
    centroids = np.array([row.vector for row in first], np.int64).reshape(-1, width)
    shards = store_shards(numbers, width, columns)
    for _ in range(rounds):
        centroids = update(shards, assign(shards, centroids, columns), centroids, columns)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, ids, nearest, distances in zip(*(column.to_pylist() for column in batch.columns)):
                yield pa.RecordBatch.from_pydict({id_col: np.frombuffer(ids, np.int64), "cluster": np.frombuffer(nearest, np.int32),
                                                  "distance": np.frombuffer(distances, np.int64)})

    assigned = map_batches(assign(shards, centroids, columns), unpack, f"`{id_col}` bigint, cluster int, distance bigint")
    return Clusters(written(assigned, "clustered-vectors"), centroids.tolist())
