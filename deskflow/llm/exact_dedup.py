"""Exact deduplication of texts against a persistent index of their digests.

The index is a table bucketed and sorted by digest. A batch is reduced to one
row per digest, joined with the index by sort-merge without moving the index,
and its new digests are appended. Texts are hashed where they are read; only
digests are shuffled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.llm.columns import unused_names
from deskflow.sources.runs import written
from deskflow.session import run_folder


def text_digest(text_col: str = "text"):
    """SHA-256 of the UTF-8 text, 32 bytes; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))


class DigestIndex:
    """The digests of all texts accepted so far, each with the id that stays.

    ``table`` names it in the session's catalog and ``path`` holds its files, so
    another session can open it again. ``buckets`` must stay the same over its
    life; choose it so that a bucket of the full index fits a task.
    """

    def __init__(self, spark: SparkSession, table: str, path: str, buckets: int = 64):
        self.spark, self.table, self.buckets = spark, table, buckets
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{table}` (digest BINARY, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")

    @classmethod
    def temporary(cls, spark: SparkSession) -> DigestIndex:
        """An empty index for one job, under the shared work folder."""
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return cls(spark, f"digests_{uuid.uuid4().hex}", run_folder(spark, "digest-index"), buckets)

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, texts: DataFrame) -> None:
        """Append the rows (digest, keep_id) whose digest is not stored yet."""
        new = texts.join(self.rows().hint("merge"), "digest", "left_anti")
        new.repartition(self.buckets, "digest").select("digest", "keep_id").write.insertInto(self.table)


def deduplicate(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Compare ``docs`` with each other and with ``index``, and add their texts to it.

    Returns (id, keep_id, group_size, kept, digest) for every row. Of equal texts
    the stored one stays; among new ones the largest id. ``group_size`` counts
    the equal rows of this batch. A null text equals an empty one. Rows repeated
    with one id are all marked alike, and rows without an id stay only if no row
    with an id has their text. Running the same batch again changes nothing.
    """
    hashed = written(docs.select(F.col(id_col).alias("id"), text_digest(text_col).alias("digest")),
                     "digests")
    groups = hashed.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    index.add(groups)
    stay = groups.drop("keep_id").join(index.rows().hint("merge"), "digest")
    return hashed.join(stay, "digest").select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, one per text, with all their columns.
    Of rows repeated with one id and text, one stays."""
    def key(column: str):
        return F.coalesce(F.col(column).cast("string"), F.lit(""))

    names = unused_names(docs, "id", "digest")
    stay = deduplicate(docs, DigestIndex.temporary(docs.sparkSession), id_col, text_col).where("kept")
    stay = stay.select(key(id_col).alias(names[0]), F.col("digest").alias(names[1])).distinct()
    named = docs.withColumns(dict(zip(names, [key(id_col), text_digest(text_col)])))
    return named.join(stay, names, "left_semi").dropDuplicates(names).select(docs.columns)
