"""Connected components of large graphs, and spanning links within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.sources.runs import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: (id, component).

    ``links`` has bigint columns ``a`` and ``b``; ids without links are absent.
    Each round moves every link to the smallest neighbour of one of its ends
    until only stars remain, which takes about log(size) rounds. Minima are
    combined before the shuffle and joined back, so a node with very many links
    is spread over tasks. Each round is written and read back.
    """
    def joined(edges: DataFrame) -> DataFrame:
        """Every neighbour ``v`` of ``u`` with the smallest id among ``u`` and its neighbours."""
        least = edges.groupBy("u").agg(F.min("v").alias("least"))
        return edges.join(least, "u").withColumn("least", F.least("u", "least"))

    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                    .distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("id"), F.col("v").alias("component"))).distinct()
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = joined(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        small = joined(large)
        edges = written(small.select(F.col("v").alias("u"), F.col("least").alias("v"))
                        .unionByName(small.select("u", F.col("least").alias("v")))
                        .where("u <> v").distinct(), "links")


def spanning_links(size: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect ``size`` items exactly as all their links would.

    ``linked(i, others)`` tells which of ``others`` item ``i`` links to. An item
    is only compared with those no link has reached yet, so a dense group costs
    little more than its size.
    """
    found, left = [], np.arange(size)
    while len(left):
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            item = queue.pop()
            near = linked(item, left)
            found += [(item, int(other)) for other in left[near]]
            queue += left[near].tolist()
            left = left[~near]
    return found


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Consecutive rows that agree in the first ``keys`` bigint columns, as one
    table per group. Rows must arrive sorted by them."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(keys)], 1)
        cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(1)) + 1).tolist(), len(values)]
        for a, b in zip(cuts, cuts[1:]):
            key = values[a].tolist()
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            last = key
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def in_blocks(members: DataFrame, groups: list[str], weight: str, most: int) -> DataFrame:
    """Split large groups so that any two members meet in one task.

    A group of total ``weight`` above ``most`` is dealt into blocks, and each
    member is repeated for every pair of blocks with its own: (block_a, block_b)
    name the pair and ``block`` the member's own. Groups within ``most`` have one
    block. ``members`` needs a bigint column ``id``.
    """
    sizes = members.groupBy(*groups).agg(F.ceil(F.sum(weight) / most).alias("_blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("_blocks"))
    return (members.join(sizes, groups).withColumn("block", own)
            .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_blocks") - 1)))
            .withColumn("block_a", F.least("block", "_other")).withColumn("block_b", F.greatest("block", "_other"))
            .drop("_blocks", "_other"))
