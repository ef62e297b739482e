"""Session helpers: a tuned SparkSession and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Session settings every job relies on: UTC wall clock (timestamps are stored
# without zone), adaptive execution for runtime re-planning and skew splits.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(master: str | None = None, app_name: str = "deskflow",
                shuffle_partitions: int | None = None) -> SparkSession:
    """Return the active session or build one with ``DEFAULT_CONF``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for lineage cuts, scratch tables and exports.

    Uses the cluster's ``spark.checkpoint.dir`` (or a checkpoint folder set on
    the context). Only when neither is set and the session runs in local mode
    (tests, a laptop) a new folder under the session's warehouse is set as the
    context's checkpoint folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work")
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the work root for one run of a job."""
    return f"{work_root(spark)}/deskflow/{label}/{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Jobs whose tasks run Python code (Arrow-batched ``mapInPandas``) need it
    on every executor. The package is zipped in memory, written into a new
    folder under the shared work folder and added with ``addPyFile``, the
    same as ``spark-submit --py-files``.
    """
    import io
    import os
    import zipfile

    import deskflow

    sc = spark.sparkContext
    flag = "spark.deskflow.shipped"
    if spark.conf.get(flag, "") == sc.applicationId:
        return
    pkg_dir = os.path.dirname(os.path.abspath(deskflow.__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    target = f"{run_folder(spark, 'package')}/deskflow.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, False)
    out.write(bytearray(buffer.getvalue()))
    out.close()
    sc.addPyFile(target)
    spark.conf.set(flag, sc.applicationId)
