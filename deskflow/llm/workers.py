"""Running Python code over text columns in Arrow batches."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskflow.session import ship_package

# Texts handed to a vectorised function at once, in characters. A longer text
# is a slice of its own, so working memory follows this or the longest text.
SLICE_CHARS = 4_000_000


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a public tokenizer file, read on Spark's driver.

    ``folder`` defaults to the environment variable TOKENIZER_DIR. The files
    hold a vocabulary of fixed size, so their bytes are broadcast to the tasks.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


_MODELS: dict = {}


def shared_model(spark: SparkSession, file: bytes, build: Callable[[bytes], object]) -> Callable[[], object]:
    """A function for tasks that gives ``build(file)``, made once per Python worker.
    Files are told apart by their content, so a worker can serve several."""
    sent, key = broadcast(spark, file), (build.__qualname__, hashlib.sha256(file).digest())

    def model():
        if key not in _MODELS:
            _MODELS[key] = build(sent.value)
        return _MODELS[key]

    return model


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]],
                                                  Iterator[pa.RecordBatch]],
                schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with this package importable on every executor."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def broadcast(spark: SparkSession, value):
    return spark.sparkContext.broadcast(value)


def id_and_text(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns an operator reads, under names of its own; null text is empty."""
    return df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def slices(texts: list[str], most: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges whose texts hold about ``most`` characters."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield start, len(texts)
