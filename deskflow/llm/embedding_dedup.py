"""Near-duplicate embeddings by an exact metric range join.

Unit vectors at a cosine of at least ``c`` lie within ``sqrt(2 - 2c)`` of each
other. A few pivots divide the space into cells. A vector is repeated in another
cell only if, by the triangle inequality, a partner may lie there, and every
cell is joined on its own. Where nearly every vector would be repeated in nearly
every cell, the space stays whole. Cells of any size are split into pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.llm.components import connected_components, in_blocks, sorted_groups, spanning_links
from deskflow.sources.runs import written
from deskflow.llm.workers import map_batches

ROUTED = "label bigint, width bigint, cell bigint, home bigint, id bigint, copies bigint, vector array<{}>"
KEYS = ["label", "width", "cell", "block_a", "block_b"]
SAMPLE = 1_000  # vectors on which the pivots are tried
ROWS = 500      # vectors compared with all others of a task at a time


def unit(rows: list | np.ndarray) -> np.ndarray:
    vectors = np.array(rows, float)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)  # squares of tiny or huge values stay finite
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cells(vectors: np.ndarray, pivots: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own cell, and which cells it must be compared in.

    Partners of a vector lie within ``reach``, so they are in another cell only if
    the plane between the two pivots is that near. Of two cells, the pair meets in
    the one with the lower number.
    """
    squares = 2 - 2 * vectors @ pivots.T
    own = squares.argmin(1)
    apart = np.sqrt(np.maximum(0, 2 - 2 * pivots @ pivots.T))[own]
    near = squares - squares[np.arange(len(own)), own][:, None] <= 2 * reach * apart + 1e-9
    return own, near & (np.arange(len(pivots)) <= own[:, None])


def useful_pivots(sample: np.ndarray, pivots: int, reach: float) -> np.ndarray:
    """The first ``pivots`` vectors of ``sample``, or one alone where cells would not
    halve the comparisons."""
    members = cells(sample, sample[:pivots], reach)[1].mean(0)
    return sample[:pivots] if (members ** 2).sum() < 0.5 else sample[:1]


def close_pairs(units: np.ndarray, first: int, cosine: float) -> np.ndarray:
    """Which vectors have at least that cosine. With ``first``, only pairs of one of
    so many first vectors and one of the others are compared."""
    near = np.zeros((len(units), len(units)), bool)
    for a in range(0, first or len(units), ROWS):
        b = min(a + ROWS, first or len(units))
        near[a:b, first:] = units[a:b] @ units[first:].T >= cosine
    if first:
        near[first:, :first] = near[:first, first:].T
    return near


def link_vectors(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label", *, cosine: float = 0.93, pivots: int = 16,
                 block: int = 6_000) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine``.

    Returns (id, n_links, component_id) for every row: how many other rows it
    links to directly, and the smallest id it can reach. Vectors that are null,
    empty or zero, or hold null or non-finite values, and rows with a null label
    link with nothing; neither do vectors of different lengths. Equal vectors are
    compared once and counted in full. Ids must be unique and not null.

    ``pivots`` vectors with the lowest hash of their id divide the space. A task
    compares up to two blocks of ``block`` vectors.
    """
    single = embeddings.schema[vector_col].dataType.simpleString() == "array<float>"
    number = "float" if single else "double"
    usable = (F.col("label").isNotNull() & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
              & F.exists("vector", lambda x: x != 0))
    rows = written(embeddings.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"),
                                     F.col(vector_col).cast(f"array<{number}>").alias("vector"))
                   .withColumn("key", F.when(usable, F.sha2(F.to_binary(F.to_json(F.struct("label", "vector")),
                                                                        F.lit("utf-8")), 256))), "vectors")
    distinct = written(rows.where("key IS NOT NULL").groupBy("key").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"),
        F.first("vector").alias("vector")).where("id IS NOT NULL"), "distinct-vectors")
    sample = [row.vector for row in distinct.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()]
    reach = float(np.sqrt(2 - 2 * cosine))
    centres = (useful_pivots(unit([vector for vector in sample if len(vector) == len(sample[0])]), pivots, reach)
               if sample else None)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, copies, labels = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            values = batch.column(3).flatten().to_numpy(zero_copy_only=False)
            widths = batch.column(3).value_lengths().to_numpy(zero_copy_only=False)
            starts = np.cumsum(widths) - widths
            for width in np.unique(widths):
                at = np.flatnonzero(widths == width)
                vectors = values[starts[at][:, None] + np.arange(width)]
                own, near = (cells(unit(vectors), centres, reach) if width == centres.shape[1]
                             else (np.zeros(len(at), int), np.ones((len(at), 1), bool)))
                row, cell = np.nonzero(near)
                yield pa.RecordBatch.from_pydict({
                    "label": labels[at[row]], "width": np.full(len(row), width, np.int64), "cell": cell,
                    "home": own[row], "id": ids[at[row]], "copies": copies[at[row]],
                    "vector": pa.ListArray.from_arrays(np.arange(len(row) + 1, dtype=np.int32) * width, vectors[row].ravel())})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, len(KEYS)):
            cell, first, second = (group.column(name)[0].as_py() for name in ("cell", "block_a", "block_b"))
            group = group.take(np.argsort(group.column("block").to_numpy(), kind="stable"))
            ids, home, copies, at = (group.column(name).to_numpy() for name in ("id", "home", "copies", "block"))
            units = unit(group.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1))
            near = close_pairs(units, int((at == at[0]).sum()) if first != second else 0, cosine)
            guests = np.flatnonzero(home != cell)
            near[np.ix_(guests, guests)] = False
            np.fill_diagonal(near, False)
            edges = np.array(spanning_links(len(ids), lambda i, others: near[i, others]), int).reshape(-1, 2)
            counts = np.concatenate([near[i:i + ROWS] @ copies for i in range(0, len(ids), ROWS)])
            some = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({
                "a": np.concatenate([ids[edges[:, 0]], ids[some]]),
                "b": np.concatenate([ids[edges[:, 1]], ids[some]]),
                "links": np.concatenate([np.zeros(len(edges), np.int64), counts[some]])})

    routed = map_batches(distinct.select("id", "copies", "label", "vector"), route, ROUTED.format(number))
    split = in_blocks(routed.withColumn("one", F.lit(1)), ["label", "width", "cell"], "one", block).drop("one")
    split = split.select(*KEYS, "block", "home", "id", "copies", "vector")
    found = written(split.repartition(*KEYS).sortWithinPartitions(*KEYS).mapInArrow(
        compare, "a bigint, b bigint, links bigint"), "vector-links")
    counts = found.where("a = b").groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    parts = connected_components(found.select("a", "b")).withColumnRenamed("id", "first")
    groups = (distinct.select("key", F.col("id").alias("first"), "copies").join(counts, "first", "left")
              .join(parts, "first", "left"))
    return rows.select("id", "key").join(groups, "key", "left").select(
        F.col("id").alias(id_col),
        (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
        F.coalesce("component", "first", "id").alias("component_id"))
