"""Flat-file exports for the dashboards: single CSV files and JSON lines.

A CSV export is written by all tasks in parallel, as ordered part files of a
globally sorted DataFrame, and then joined into the one named file: by the
file system's own concatenation where it has one (a metadata operation on
HDFS), else by a byte copy streamed through the Spark driver. No single task
sorts or formats the whole table. Part files to be copied are compressed. They stay
in the folder ``_parts`` beside the file, and reading the export back takes them in
parallel; a file joined by concatenation is read by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV dialect of every export: RFC 4180 quoting (doubled inner quotes), spaces
# kept, NULL as an empty field, "" for an empty string, ISO timestamps with
# microseconds.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
    "lineSep": "\n",
}
# Reading tells "" from an empty field: NULL is the absence of any text, for which
# the parser needs a mark that no text holds.
READ_OPTIONS = {**CSV_OPTIONS, "header": "true", "multiLine": "true", "mode": "FAILFAST",
                "emptyValue": "", "nullValue": "\x00"}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _parts_folder(path: str) -> str:
    folder, _, name = path.rpartition("/")
    return f"{folder}/_parts/{name}"


def _csv_header(columns: list[str]) -> str:
    def quote(name: str) -> str:
        if any(c in name for c in ',"\n\r'):
            return '"' + name.replace('"', '""') + '"'
        return name
    return ",".join(quote(c) for c in columns) + "\n"


def write_single_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` (already ordered) as one UTF-8 CSV file with a header.

    ``path`` must not exist yet; callers give each export a new folder.
    """
    spark = df.sparkSession
    parts_dir = _parts_folder(path)
    fs, target, jvm = _fs(spark, path)
    joins_files = fs.hasPathCapability(target, "fs.capability.paths.concat")
    (df.write.options(**CSV_OPTIONS).option("header", "false")
     .option("compression", "none" if joins_files else "gzip").csv(parts_dir))
    _, parts_path, _ = _fs(spark, parts_dir)
    parts = sorted((s.getPath() for s in fs.listStatus(parts_path)
                    if s.getPath().getName().startswith("part-")),
                   key=lambda p: int(p.getName().split("-")[1]))
    header = bytearray(_csv_header(df.columns).encode("utf-8"))
    out = fs.create(target, False)
    out.write(header)
    out.close()
    if parts and joins_files:
        _concatenate(spark, fs, target, parts)
        fs.delete(parts_path, True)  # its files have moved into the target
    else:
        # Stream the parts into the file this call just created.
        out = fs.create(target, True)
        out.write(header)
        for p in parts:
            stream = jvm.java.util.zip.GZIPInputStream(fs.open(p), 1 << 16)
            jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, out, 1 << 20, False)
            stream.close()
        out.close()
    return path


def _concatenate(spark: SparkSession, fs, target, parts: list) -> None:
    """Let the file system append the files to ``target``."""
    sources = spark.sparkContext._gateway.new_array(spark.sparkContext._jvm.org.apache.hadoop.fs.Path, len(parts))
    for i, part in enumerate(parts):
        sources[i] = part
    fs.concat(target, sources)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with its declared schema, records in file order.

    Quoted line breaks keep a CSV file from being split, so the part files are
    read instead where they are kept, each by a task of its own.
    """
    reader = spark.read.options(**READ_OPTIONS).schema(schema)
    fs, marker, _ = _fs(spark, f"{_parts_folder(path)}/_SUCCESS")
    if not fs.exists(marker):
        return reader.csv(path)
    # A part file is read whole and in order; names of part files follow the sort order.
    return (reader.option("header", "false").csv(_parts_folder(path))
            .select("*", F.col("_metadata.file_name").alias("_part"), F.monotonically_increasing_id().alias("_at"))
            .orderBy("_part", "_at").drop("_part", "_at"))


def write_json_lines(df: DataFrame, path: str) -> str:
    """JSON lines with NULL fields written as null."""
    df.write.option("ignoreNullFields", "false").json(path)
    return path


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def array_as_json(col: str) -> F.Column:
    return F.to_json(F.col(col))
