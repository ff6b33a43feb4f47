"""Parquet folders whose rows lie in buckets by a key, so that joins on it leave them where they are.

Spark plans such joins for tables of its catalog only. The files themselves are enough, though: a folder
written here can be named to the catalog of any later session, which costs nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def write_in_buckets(rows: DataFrame, path: str, key: str, buckets: int) -> None:
    """Write the rows to the new folder `path`, one file per bucket, each sorted by the key."""
    name = f"written_{uuid.uuid4().hex}"
    dealt = rows.repartition(buckets, key)
    dealt.write.bucketBy(buckets, key).sortBy(key).format("parquet").option("path", path).saveAsTable(name)
    rows.sparkSession.sql(f"DROP TABLE {name}")  # the entry only: the folder is not the catalog's


@contextmanager
def bucketed_columns(spark: SparkSession, path: str, columns: dict[str, str], key: str, buckets: int) -> Iterator[DataFrame]:
    """These columns (name: type) of a folder written in buckets, for as long as the context lasts."""
    name = f"read_{uuid.uuid4().hex}"
    fields = ", ".join(f"`{column}` {kind}" for column, kind in columns.items())
    spark.sql(f"CREATE TABLE {name} ({fields}) USING parquet CLUSTERED BY ({key}) INTO {buckets} BUCKETS LOCATION '{path}'")
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")
