"""Tables that a job keeps while it runs, in the folder all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, from ``spark.checkpoint.dir``
    (or a checkpoint folder set on the context)."""
    sc = spark.sparkContext
    d = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir to a location all executors can reach"
        )
    return d.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job``."""
    return f"{shared_dir(spark)}/millrace-runs/{job}-{uuid.uuid4().hex[:16]}"


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a table of its own and return that table.

    Plans that use a result several times then compute it once, and joins on
    the table shuffle it plainly, so Spark can split a hot key.
    """
    path = f"{run_dir(df.sparkSession, name)}/{name}.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
