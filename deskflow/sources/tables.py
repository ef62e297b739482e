"""Reading input tables with their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskflow.schemas import INPUT_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def read_declared(spark: SparkSession, path: str, schema: T.StructType,
                  fmt: str = "parquet") -> DataFrame:
    """Read ``path`` and return exactly the declared columns, in declared order.

    The stored schema is checked first (file footers only, no data scan): a
    missing or mistyped column raises ``SchemaMismatch`` instead of silently
    turning into a NULL column. Extra stored columns are pruned away.
    """
    stored = spark.read.format(fmt).load(path).schema
    by_name = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in schema.fields:
        if field.name not in by_name:
            problems.append(f"missing column {field.name}")
        elif by_name[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {by_name[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))
    return spark.read.format(fmt).schema(schema).load(path).select(
        *[F.col(f.name) for f in schema.fields])


def read_input(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return read_declared(spark, f"{base_dir.rstrip('/')}/{name}.parquet", INPUT_SCHEMAS[name])


class InputTables:
    """Lazy accessors for the input tables under one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def _read(self, name: str) -> DataFrame:
        return read_input(self.spark, self.base_dir, name)

    @cached_property
    def snapshots(self) -> DataFrame:
        return self._read("inquiry_snapshots")

    @cached_property
    def dialogs(self) -> DataFrame:
        return self._read("source_dialogs")

    @cached_property
    def class_codes(self) -> DataFrame:
        return self._read("class_codes")

    @cached_property
    def rules(self) -> DataFrame:
        return self._read("promotion_rules")

    @cached_property
    def themes(self) -> DataFrame:
        return self._read("backlog_themes")

    @cached_property
    def agents(self) -> DataFrame:
        return self._read("support_agents")

    @cached_property
    def assessments(self) -> DataFrame:
        return self._read("qa_assessments")

    @cached_property
    def assessment_log(self) -> DataFrame:
        return self._read("qa_assessment_log")

    @cached_property
    def marks(self) -> DataFrame:
        return self._read("criterion_marks")

    @cached_property
    def kb_content(self) -> DataFrame:
        return self._read("kb_content")

    @cached_property
    def shared_blocks(self) -> DataFrame:
        return self._read("shared_blocks")

    @cached_property
    def kb_events(self) -> DataFrame:
        return self._read("kb_events")

    @cached_property
    def reply_drafts(self) -> DataFrame:
        return self._read("reply_drafts")


# CSV dialect of the dialog corpus as exported by spreadsheet tools: a header,
# RFC 4180 quoting (quoted fields may hold commas and line breaks), UTF-8, and
# no trimming, so text survives byte for byte.
CORPUS_CSV_OPTIONS = {
    "header": "true", "multiLine": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "FAILFAST",
    # A quoted empty field is empty text; only a field without quotes is NULL.
    "emptyValue": "", "nullValue": "\x00",
}


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """The dialog corpus from Parquet or from a CSV file with a header.

    CSV columns are read as strings with the declared names; ``row_seq`` is
    taken from the file when present, and must be (it orders the corpus)."""
    schema = INPUT_SCHEMAS["source_dialogs"]
    if not path.lower().endswith(".csv"):
        return read_declared(spark, path, schema)
    raw = spark.read.options(**CORPUS_CSV_OPTIONS).schema(
        T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    ).csv(path)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
