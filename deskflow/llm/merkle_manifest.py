"""Manifests that prove which records a dataset holds.

Records are leaves of Merkle trees, one tree per group, and the trees' roots are
leaves of a last tree. A tree only grows at its end: an appended leaf joins the
open subtrees beside it, and every later sibling extends the proofs, here called
witnesses, of the leaves below. Tasks append blocks of leaves that are aligned
with the tree; the blocks' roots are appended in the same way, level by level.

Texts are hashed where they are read. Only digests are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskflow.llm.components import sorted_groups
from deskflow.llm.workers import map_batches
from deskflow.sources.runs import written

BITS = 12                              # a task appends blocks of 2^12 leaves
WITNESS = "witness array<struct<before:string,after:string>>"
RESULTS = ("witness", "subroot", "root")


def digest(*columns: str | Column) -> Column:
    """SHA-256 of a record in lower-case hexadecimal.

    Each column counts as its length in UTF-8 bytes, a colon and its value, or as
    ``-`` if it is null, so that no two records give the same bytes.
    """
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def fold(leaf: str | Column, witness: str | Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(witness, start, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def proof(witness: str | Column) -> Column:
    """SHA-256 of all siblings of a witness, from the leaf up."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(step["before"], step["after"])), ""), 256)


class GrowingTree:
    """A Merkle tree that grows at its end and keeps the witness of each leaf.

    A witness has one step per level: the sibling's digest before or after the own
    one, or neither where a node is alone.
    """

    def __init__(self) -> None:
        self.witnesses: list[list[tuple[str, str]]] = []
        self.open: list[tuple[int, str, int]] = []  # complete subtrees: height, digest, first leaf

    def append(self, leaf: str) -> None:
        self.witnesses.append([])
        self._join(0, leaf, len(self.witnesses) - 1)

    def close(self, height: int) -> None:
        """Complete the tree to ``height`` at least; nodes without a sibling are hashed alone."""
        while len(self.open) > 1 or self.open[0][0] < height:
            level, own, first = self.open.pop()
            self._extend(first, len(self.witnesses), "", "")
            self._join(level + 1, hashlib.sha256(own.encode()).hexdigest(), first)

    def _join(self, height: int, own: str, first: int) -> None:
        while self.open and self.open[-1][0] == height:
            _, left, start = self.open.pop()
            self._extend(start, first, "", own)
            self._extend(first, len(self.witnesses), left, "")
            height, own, first = height + 1, hashlib.sha256((left + own).encode()).hexdigest(), start
        self.open.append((height, own, first))

    def _extend(self, start: int, end: int, before: str, after: str) -> None:
        step = (before, after)
        for witness in self.witnesses[start:end]:
            witness.append(step)


def numbered(rows: DataFrame) -> DataFrame:
    """Put each tree's rows in order: adds ``tree``, ``at`` and ``size``.

    ``rows`` has the tree's name in ``key`` and is ordered by ``rank``, ``digest``
    and ``row``, which is unique. Sorting deals out ranges, so a large tree spreads
    over many tasks; one small row per task and tree turns places into positions.
    Later trees have larger numbers.
    """
    order = ["key", "rank", "digest", "row"]
    placed = written(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                     .withColumn("place", F.monotonically_increasing_id()), "manifest-order")
    placed = placed.withColumn("task", F.shiftright("place", 33))
    tree = Window.partitionBy("key")
    earlier = tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("key", "task").agg(F.min("place").alias("first"), F.count("*").alias("rows")).select(
        "key", "task", F.min("first").over(tree).alias("tree"), F.sum("rows").over(tree).alias("size"),
        (F.col("first") - F.coalesce(F.sum("rows").over(earlier), F.lit(0))).alias("start"))
    return placed.join(written(starts, "manifest-starts"), ["key", "task"]).withColumn(
        "at", F.col("place") - F.col("start")).drop("key", "task", "rank", "row", "place", "start")


def with_witness(nodes: DataFrame) -> DataFrame:
    """Append the ``digest`` of each node to its tree and add its ``witness``.

    ``nodes`` has ``tree``, ``at`` from 0, the tree's ``size``, and any other columns.
    """
    keys = ["tree", "block"]
    first = [*keys, "at", "size", "digest"]
    ordered = (nodes.withColumn("block", F.shiftright("at", BITS))
               .select(*first, *[c for c in nodes.columns if c not in first])
               .repartition(*keys).sortWithinPartitions(*keys, "at"))

    def append(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in sorted_groups(batches, len(keys)):
            tree = GrowingTree()
            for leaf in block.column("digest").to_pylist():
                tree.append(leaf)
            tree.close(BITS if block.column("size")[0].as_py() > 1 << BITS else 0)
            ends = [0]
            for own in tree.witnesses:
                ends.append(ends[-1] + len(own))
            before, after = zip(*chain.from_iterable(tree.witnesses)) if ends[-1] else ((), ())
            steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())],
                                               names=["before", "after"])
            witnesses = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps)
            yield from block.append_column("witness", witnesses).to_batches()

    schema = StructType(ordered.schema.fields + StructType.fromDDL(WITNESS).fields)
    own = written(map_batches(ordered, append, schema), "manifest-blocks")
    if own.where(F.col("size") > 1 << BITS).isEmpty():
        return own.drop("block")
    roots = own.where(F.col("at") % (1 << BITS) == 0).select(
        "tree", F.col("block").alias("at"), F.shiftright(F.col("size") + ((1 << BITS) - 1), BITS).alias("size"),
        fold("digest", "witness").alias("digest"))
    above = with_witness(roots).select("tree", F.col("at").alias("block"), F.col("witness").alias("above"))
    return own.join(above, keys).withColumn("witness", F.concat("witness", "above")).drop("block", "above")


def build(leaves: DataFrame, tree_col: str, order_col: str, leaf_col: str = "leaf") -> DataFrame:
    """The manifest of ``leaves``: its rows with ``witness``, ``subroot`` and ``root``.

    ``leaf_col`` holds each record's ``digest``. Rows with one value of
    ``tree_col`` form a tree, in ascending order of ``order_col``; rows that tie are
    ordered by their digest. In a tree, every two neighbours are hashed together, a
    last one alone, until one node remains, the subroot. The subroots, in ascending
    order of ``tree_col`` as text, give the root in the same way. Nulls come first
    in both orders. A witness leads from the leaf through its subroot to the root.

    Repeated rows are leaves of their own. An empty table gives no rows. Other
    columns are kept, except those named like a result, which are replaced.
    """
    kept = [c for c in leaves.columns if c not in RESULTS]
    rows = written(leaves.select(
        F.coalesce(F.concat(F.lit("="), F.col(tree_col).cast("string")), F.lit("")).alias("key"),
        F.col(order_col).alias("rank"), F.col(leaf_col).alias("digest"), F.monotonically_increasing_id().alias("row"),
        F.struct(*kept).alias("kept")), "manifest-leaves")
    grown = with_witness(numbered(rows))
    trees = grown.where("at = 0").select(
        F.lit("").alias("key"), F.col("tree").alias("rank"), fold("digest", "witness").alias("digest"),
        F.col("tree").alias("row"), F.col("tree").alias("of"))
    tops = with_witness(numbered(trees)).select(
        F.col("of").alias("tree"), F.col("digest").alias("subroot"), F.col("witness").alias("above"),
        fold("digest", "witness").alias("root"))
    return grown.join(tops, "tree").select(
        "kept.*", F.concat("witness", "above").alias("witness"), "subroot", "root")


def verify(manifest: DataFrame, leaf_col: str) -> DataFrame:
    """Check records against their manifest: adds ``folded_root``, what the digest
    in ``leaf_col`` and the stored siblings lead to, and whether it is the root."""
    return (manifest.withColumn("folded_root", fold(leaf_col, "witness"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
