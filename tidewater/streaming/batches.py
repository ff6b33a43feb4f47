"""Keep an aggregate up to date while an archive's rows arrive, and pick up after a stop.

Progress and state live in a checkpoint folder. Each micro-batch's updated groups go to a folder named by its
batch id, which a replayed batch overwrites, so a job that was stopped goes on without counting a row twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def run_aggregate_stream(
    spark: SparkSession,
    source: str,
    aggregate: Callable[[DataFrame], DataFrame],
    checkpoint_dir: str,
    output_dir: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every row available now, then stop; rerunning picks up only new files.

    `source`, a folder or a path pattern, is watched for Parquet files of measurement rows (only names matching
    `file_glob`, if given). A micro-batch takes about 1 GB of files unless their number is given.
    """
    options = {"pathGlobFilter": file_glob} if file_glob else {}
    schema = spark.read.options(**options).parquet(source).schema
    batch_size = {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {"maxBytesPerTrigger": 1 << 30}
    rows = spark.readStream.options(**batch_size, **options).schema(schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_dir}/batch_id={batch_id}")

    query = (
        aggregate(rows.parquet(source))
        .writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
