"""Session-level helpers: where jobs may write their own working tables."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write below it, so every
    executor sees the same files and a lost executor loses nothing.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running this job"
        )
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` below the shared work dir."""
    return f"{shared_work_dir(spark)}/{name}/run-{uuid.uuid4().hex}"


def written_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared work dir and return the written table.

    Like ``checkpoint()``, but the plan runs once and the row count of the
    result is known without running it again.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write to the shared work dir."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_work_dir(spark) + "/rdd-checkpoints")


def job_dir(spark: SparkSession, name: str, source: str) -> str:
    """The folder where job ``name`` keeps the tables it builds from ``source``.

    The same job over the same source always uses the same folder, so a rerun
    replaces (or, for merged tables, re-merges into) its tables instead of
    adding another copy. ``source`` may carry more than a path, such as a
    schema, to keep tables of different shapes apart.
    """
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{shared_work_dir(spark)}/{name}/{digest}"
