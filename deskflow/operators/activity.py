"""Distinct counts per day and over spans of days, from stored summaries.

A day's summary holds one HyperLogLog sketch per counted column. Sketches merge:
the union of several counts a value once however many of them saw it. So new
captures are summarised alone and merged into the stored days, late and repeated
ones too, and any span of days is counted without reading a capture again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskflow.operators.ingest import split_valid

# 2^14 registers, 16 kB a sketch: a standard error of 0.8%, so 5% is six times that.
REGISTER_BITS = 14
COUNTED = {"snapshots": "snapshot_id", "tickets": "inquiry_id", "clients": "client_name"}
SUMMARY_SCHEMA = T.StructType([T.StructField("day", T.DateType(), True)]
                              + [T.StructField(name, T.BinaryType(), True) for name in COUNTED])


def daily_summaries(captures: DataFrame) -> DataFrame:
    """One row per calendar day of the valid captures. Values are hashed first,
    because a sketch leaves out empty texts."""
    valid, _ = split_valid(captures)
    return valid.groupBy(F.to_date("captured_at").alias("day")).agg(*[
        F.hll_sketch_agg(F.xxhash64(column), REGISTER_BITS).alias(name) for name, column in COUNTED.items()])


def merge_summaries(stored: DataFrame, new: DataFrame) -> DataFrame:
    """One row per day that either holds."""
    return stored.unionByName(new).groupBy("day").agg(*[F.hll_union_agg(name).alias(name) for name in COUNTED])


def _estimate(sketches: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketches))


def active_clients(summaries: DataFrame, spans: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Estimated clients of each day and of the spans of days that end with it,
    for every day from the first to the last, 0 where there were none.

    Each summary is sent to the days whose spans hold it, so the work follows the
    number of days, however many captures there were.
    """
    days = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last")).filter("first IS NOT NULL").select(
        F.explode(F.sequence("first", "last")).alias("day"))
    reached = summaries.select(F.col("day").alias("_of"), "clients", F.explode(
        F.sequence("day", F.date_add("day", max(spans) - 1))).alias("day"))
    age = F.date_diff("day", "_of")
    names = [f"clients_{span}d" for span in spans]
    counts = reached.groupBy("day").agg(*[
        _estimate(F.when(age < span, F.col("clients"))).alias(name) for span, name in zip(spans, names)])
    return days.join(counts, "day", "left").select(
        "day", *[F.coalesce(F.col(name), F.lit(0)).cast("double").alias(name) for name in names])


def inflation_by(summaries: DataFrame, period: str = "month") -> DataFrame:
    """Estimated captures per ticket in each week, month, quarter or year. A ticket
    captured on several days of a period counts once in it."""
    return (summaries.groupBy(F.to_date(F.date_trunc(period, "day")).alias("period_start"))
            .agg(_estimate(F.col("snapshots")).alias("snapshots"), _estimate(F.col("tickets")).alias("tickets"))
            .withColumn("inflation", F.try_divide(F.col("snapshots").cast("double"), F.col("tickets"))))
