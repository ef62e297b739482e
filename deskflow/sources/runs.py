"""Tables that gain one committed folder per run, in the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from deskflow.session import run_folder


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to a new shared folder and read back.

    This cuts the lineage: a lost executor re-runs one step, not the whole job,
    and branches that share the result do not compute it again.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _run_paths(spark: SparkSession, folder: str) -> list[str]:
    """Complete runs under ``folder``: those with a ``_SUCCESS`` marker."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    runs = [status.getPath() for status in fs.listStatus(path)]
    return sorted(run.toString() for run in runs
                  if fs.exists(jvm.org.apache.hadoop.fs.Path(run, "_SUCCESS")))


def read_runs(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All rows of the complete runs; no rows if there is none yet."""
    paths = _run_paths(spark, folder)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def append_run(df: DataFrame, folder: str) -> None:
    """Add ``df`` as a run of its own. A job that stops midway leaves a folder
    without the marker, which readers pass over."""
    df.write.parquet(f"{folder.rstrip('/')}/run-{uuid.uuid4().hex}")
