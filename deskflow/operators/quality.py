"""Input checks: key, not-null and foreign-key violations, and conforming
raw rows to the warehouse schemas."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskflow.operators.tables import conform
from deskflow.schemas import WAREHOUSE_SCHEMAS
from deskflow.session import run_folder

VIOLATION_COLUMNS = ["table_name", "check", "column_name", "bad_value", "rows"]


def _report(df: DataFrame, table: str, check: str, column: str, value: Column) -> DataFrame:
    return (df.groupBy(value.alias("bad_value")).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), F.lit(check).alias("check"),
                    F.lit(column).alias("column_name"), "bad_value", "rows"))


def duplicate_keys(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Keys shared by two or more distinct rows; rows counts distinct rows.

    Keys are counted first, so whole rows move only for keys that repeat.
    """
    value = F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
    repeated = (df.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).count()
                .filter(F.col("count") > 1))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    per_key = (df.join(repeated, same, "left_semi").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
               .filter(F.col("rows") >= 2))
    return per_key.select(F.lit(table).alias("table_name"), F.lit("primary_key").alias("check"),
                          F.lit("|".join(keys)).alias("column_name"),
                          value.alias("bad_value"), F.col("rows").cast("long"))


def null_fields(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """NULL counts of several columns in one pass; rows only where non-zero."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("rows"))
                      for c in columns])
    return (counts.select(F.explode(pairs).alias("p"))
            .filter(F.col("p.rows") > 0)
            .select(F.lit(table).alias("table_name"), F.lit("not_null").alias("check"),
                    F.col("p.column_name").alias("column_name"),
                    F.lit(None).cast("string").alias("bad_value"), F.col("p.rows").alias("rows")))


def missing_references(df: DataFrame, table: str, column: str, target: DataFrame,
                       target_column: str) -> DataFrame:
    """Non-NULL values of ``column`` absent from ``target``; rows = stored rows."""
    ref = target.select(F.col(target_column).alias(column)).distinct()
    bad = df.filter(F.col(column).isNotNull()).join(ref, column, "left_anti")
    return _report(bad, table, "foreign_key", column, F.col(column))


def warehouse_violations(snapshots: DataFrame, assessments: DataFrame, marks: DataFrame,
                         agents: DataFrame, events: DataFrame, categories: DataFrame
                         ) -> DataFrame:
    parts = [
        duplicate_keys(snapshots, "inquiry_snapshots", ["snapshot_id"]),
        duplicate_keys(assessments, "qa_assessments", ["agent_id", "category_id"]),
        null_fields(snapshots, "inquiry_snapshots",
                    ["inquiry_id", "client_name", "topic_text", "captured_at"]),
        missing_references(assessments, "qa_assessments", "category_id", categories,
                           "category_id"),
        missing_references(snapshots, "inquiry_snapshots", "agent_id", agents, "agent_id"),
        missing_references(marks, "criterion_marks", "agent_id", agents, "agent_id"),
        missing_references(events, "kb_events", "category_id", categories, "category_id"),
    ]
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", "check", "column_name", "bad_value", F.col("rows").cast("long"))


def conform_tables(frames: dict[str, tuple[DataFrame, dict[str, Column]]]) -> DataFrame:
    """Conform each source to its warehouse schema and write it to a new shared
    folder. One row per table, taken from the written rows: their count, the typed
    columns, the columns filled by a default, how many values of which column did
    not convert, and the table's path.

    The written rows also hold ``unconverted``, the names of the columns whose
    value did not convert.
    """
    spark = next(iter(frames.values()))[0].sparkSession
    folder = run_folder(spark, "conformed")
    parts = []
    for table, (df, defaults) in frames.items():
        schema = WAREHOUSE_SCHEMAS[table]
        path = f"{folder}/{table}"
        typed = conform(df, schema, defaults, "unconverted")
        typed.write.parquet(path)
        failed = F.array(*[F.struct(F.lit(name).alias("column_name"),
                                    F.count_if(F.array_contains("unconverted", name)).alias("values"))
                           for name in schema.fieldNames()])
        columns = [f"{f.name} {f.dataType.simpleString()}" for f in schema.fields]
        absent = [name for name in schema.fieldNames() if name not in df.columns]
        parts.append(spark.read.schema(typed.schema).parquet(path)
                     .agg(F.count(F.lit(1)).alias("rows"), failed.alias("failed"))
                     .select(F.lit(table).alias("table_name"), "rows",
                             F.array(*map(F.lit, columns)).alias("columns"),
                             F.array(*map(F.lit, absent)).cast("array<string>").alias("defaulted"),
                             F.filter("failed", lambda f: f["values"] > 0).alias("unconverted"),
                             F.lit(path).alias("path")))
    return reduce(DataFrame.unionByName, parts)
