"""Generic table maintenance on DataFrames: conform, insert-if-absent, upsert."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty table that Spark knows to be empty, so joins with it move nothing."""
    return spark.range(1).filter(F.lit(False)).select(
        *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema.fields])


def conform(df: DataFrame, schema: T.StructType, defaults: dict[str, Column] | None = None,
            unconverted: str | None = None) -> DataFrame:
    """Type ``df`` to ``schema``: cast present columns, fill absent ones.

    Absent columns take ``defaults[name]`` or NULL, cast to the declared type.
    A value that does not convert becomes NULL; the column named by
    ``unconverted``, if given, lists the columns where that happened in the row.
    """
    defaults = defaults or {}
    present = set(df.columns)
    cols = []
    failed = []
    for field in schema.fields:
        if field.name in present:
            value = F.col(field.name).try_cast(field.dataType)
            cols.append(value.alias(field.name))
            if df.schema[field.name].dataType != field.dataType:
                failed.append(F.when(F.col(field.name).isNotNull() & value.isNull(), F.lit(field.name)))
        else:
            value = defaults.get(field.name, F.lit(None))
            cols.append(value.cast(field.dataType).alias(field.name))
    if unconverted:
        cols.append(F.array_compact(F.array(*failed).cast("array<string>")).alias(unconverted))
    return df.select(*cols)


def insert_if_absent(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``source`` whose key is not in ``target``: an existing row wins.

    Returns only the rows to insert, so callers append them. ``source`` must
    hold at most one row per key.
    """
    return source.join(target.select(*keys), keys, "left_anti")


def upsert(target: DataFrame, source: DataFrame, keys: list[str],
           update_cols: list[str]) -> DataFrame:
    """The merged table: new keys are inserted whole, existing keys get the
    ``update_cols`` of the source row; other columns of existing rows stay.

    A NULL in a source column still overwrites, as an SQL upsert does.
    """
    t = target.withColumn("_in_t", F.lit(True)).alias("t")
    s = source.withColumn("_in_s", F.lit(True)).alias("s")
    joined = t.join(s, keys, "full_outer")
    in_t = F.coalesce(F.col("t._in_t"), F.lit(False))
    in_s = F.coalesce(F.col("s._in_s"), F.lit(False))
    cols = []
    for name in target.columns:
        if name in keys:
            cols.append(F.col(name))
        elif name in update_cols:
            cols.append(F.when(in_s, F.col("s." + name)).otherwise(F.col("t." + name)).alias(name))
        else:
            cols.append(F.when(in_t, F.col("t." + name)).otherwise(F.col("s." + name)).alias(name))
    return joined.select(*cols)


def latest_per_key(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """One row per ``key``: the first row under ``order``.

    A ranking window with ``row_number() == 1``; Spark plans it with a partial
    group limit before the shuffle, so each task sends at most one row per key
    and per map partition, whatever the key skew.
    """
    from pyspark.sql import Window
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


# Consecutive order values per bucket of the two-level scan.
SEQ_BUCKET = 1 << 20


def seq_bucket(seq: Column, size: int) -> Column:
    return ((seq - F.pmod(seq, F.lit(size))) / F.lit(size)).cast("long")


def sequence_context(df: DataFrame, key: str, seq: str, value: str, base: DataFrame,
                     base_value: str, bucket: int = SEQ_BUCKET) -> DataFrame:
    """Add ``prev_value`` (the previous row's ``value`` in ``seq`` order within
    ``key``, or the key's ``base_value`` for the first row) and ``ordinal``
    (1-based position within ``key``).

    Rows are windowed within (key, bucket of ``bucket`` consecutive seq
    values), so a window group never exceeds ``bucket`` rows. A per-bucket
    summary (last value, row count) is then scanned per key - it is smaller
    than the data by the bucket size - to carry values across buckets.
    ``seq`` must be unique within ``key``.
    """
    w_in = Window.partitionBy(key, "_bk").orderBy(seq)
    d = (df.withColumn("_bk", seq_bucket(F.col(seq), bucket))
         .withColumn("_prev", F.lag(value).over(w_in))
         .withColumn("_rn", F.row_number().over(w_in)))
    w_b = Window.partitionBy(key).orderBy("_bk")
    summary = (d.groupBy(key, "_bk")
               .agg(F.max_by(value, seq).alias("_last"), F.count(F.lit(1)).alias("_cnt"))
               .select(key, "_bk", F.lag("_last").over(w_b).alias("_carry"),
                       F.coalesce(F.sum("_cnt").over(w_b.rowsBetween(Window.unboundedPreceding, -1)),
                                  F.lit(0)).alias("_before")))
    out = (d.join(summary, [key, "_bk"], "inner")
           .join(base.select(key, F.col(base_value).alias("_base")), key, "left"))
    prev = F.when(F.col("_rn") == 1, F.coalesce("_carry", "_base")).otherwise(F.col("_prev"))
    return (out.withColumn("prev_value", prev)
            .withColumn("ordinal", F.col("_before") + F.col("_rn"))
            .drop("_bk", "_prev", "_rn", "_carry", "_before", "_base"))


def global_ordinal(df: DataFrame, order_col: str, bucket: int = SEQ_BUCKET) -> DataFrame:
    """Add ``ordinal``: 1, 2, 3 ... in ascending ``order_col`` over the whole
    table (values unique). Uses the two-level scan, so no single task sees
    the whole table."""
    keyed = df.withColumn("_all", F.lit(0))
    base = keyed.limit(0).select("_all", F.lit(None).cast("int").alias("_none"))
    return sequence_context(keyed.withColumn("_none", F.lit(None).cast("int")), "_all",
                            order_col, "_none", base, "_none", bucket).drop(
        "_all", "_none", "prev_value")


def insert_if_absent_batch(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """``insert_if_absent`` for an incoming batch against a large table.

    Only the stored keys that the batch holds take part in the anti join. Spark
    sends the batch's keys to the stored table where they are few, and shuffles
    both sides' key columns where they are many.
    """
    known = target.select(*keys).join(batch.select(*keys).distinct(), keys, "left_semi")
    return batch.join(known, keys, "left_anti")
