"""Names for columns that an operator adds to a table for a while."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_names(df: DataFrame, *names: str) -> list[str]:
    """``names`` behind as many underscores as keep them apart from the columns of ``df``."""
    taken = {column.lower() for column in df.columns}
    mark = "__"
    while any(mark + name in taken for name in names):
        mark += "_"
    return [mark + name for name in names]
