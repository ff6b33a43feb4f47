"""Intermediate tables kept on storage that every executor can read."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    A local session without `spark.checkpoint.dir` gets a folder of its own; on a cluster a missing
    setting is an error, since a machine-local folder would lose rows.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and not context.master.startswith("local["):
            raise ValueError("spark.checkpoint.dir is not set; point it at storage all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="run-"))
    return context.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the folder the session names in `spark.checkpoint.dir`.

    Later steps read the files, so they neither repeat the work nor need the executors that did it.
    With `spark.cleaner.referenceTracking.cleanCheckpoints` on, Spark deletes the files once nothing
    refers to them.
    """
    spark = df.sparkSession
    shared_folder(spark)
    kept = df.checkpoint()
    # Shuffle files go when the driver collects garbage. It has little, so in a long job they would pile up.
    spark.sparkContext._jvm.System.gc()
    return kept


def stored_table(df: DataFrame) -> DataFrame:
    """The same rows from a new Parquet table in the shared folder, whose size the planner knows.

    For small tables to join with: they are then broadcast if their size allows, before anything is shuffled.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
