"""Spark session settings for the build and its tools.

On a cluster the session is supplied by the platform; `build_session` is for local runs, the
command-line tool and tests. Shared storage for checkpoints and stream state comes from the
session's `spark.checkpoint.dir` setting; nothing here picks a machine-local folder.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the build relies on: adaptive execution (skew splits, partition coalescing), UTC session
# time so timestamps without zone are never shifted, and no web UI.
DEFAULT_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "tidewater",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the build's default settings plus `conf`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session's `spark.checkpoint.dir` setting.

    Raises when it is unset: stream state and lineage cuts must live on storage every executor
    can reach, and this library never invents a local folder for them.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError("spark.checkpoint.dir is not set; point it at shared storage")
    return path.rstrip("/")


@contextmanager
def compiled_in_parts(spark: SparkSession) -> Iterator[None]:
    """For steps that run within it, let Spark compile long row expressions in parts.

    The JVM leaves methods of more than 8000 bytes of code to its interpreter, and a whole cleaning step compiled
    as one method is longer than that.
    """
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "8000")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)
