"""Apply a Python function to every row of a DataFrame, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def map_rows(df: DataFrame, convert: Callable[[dict], dict], schema: str) -> DataFrame:
    """One output row per input row: convert(row) as a dict of the columns in `schema`."""
    target = StructType.fromDDL(schema)

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(target)
        for batch in batches:
            yield pa.RecordBatch.from_pylist([convert(row) for row in batch.to_pylist()], arrow)

    return df.mapInArrow(convert_batches, target)


def filter_rows(df: DataFrame, keep: Callable[[dict], bool], columns: list[str]) -> DataFrame:
    """The rows for which keep(row of the named columns) holds, with all their columns unchanged."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([keep(row) for row in batch.select(columns).to_pylist()], pa.bool_()))

    return df.mapInArrow(filter_batches, df.schema)
