"""Stream sources and restart-safe micro-batch sinks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millrace.sources.lines import LINE_SCHEMA

BATCH = "batch"

# A change log is summed up in a table of all keys after this many batches.
TOTALS_EVERY = 100


@dataclass(frozen=True)
class RunningReport:
    """A started stream: ``query`` watches or stops it, and ``result()`` reads
    what it has written so far, an empty table before the first batch."""

    query: StreamingQuery
    result: Callable[[], DataFrame]


def until_done(start: Callable[..., RunningReport]) -> Callable[..., DataFrame]:
    """``start`` as a finite job: process what is there and return the result."""

    @wraps(start)
    def job(spark: SparkSession, tables_dir: str, output_dir: str | None = None, **options) -> DataFrame:
        report = start(spark, tables_dir, output_dir, **options, trigger="available_now")
        report.query.awaitTermination()
        return report.result()

    return job


def _is_file(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isFile()


def stream_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw ``(file_name, offset, line)`` rows of a line table, as a stream.

    ``path`` is a folder of Parquet files or a single Parquet file (read as
    its folder filtered to that file name).  New files in the folder are
    picked up as they arrive.
    """
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def batch_writer(
    outputs: dict[str | ChangeLog, Callable[[DataFrame], DataFrame]]
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing, for each ``target -> select``,
    ``select(batch)`` to the change log ``target`` or with overwrite to
    ``target/batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for target, select in outputs.items():
                if isinstance(target, ChangeLog):
                    target.write(select(batch), batch_id)
                else:
                    select(batch).write.mode("overwrite").parquet(f"{target}/{BATCH}={batch_id}")
        finally:
            batch.unpersist()

    return write


def run(writer: DataStreamWriter, checkpoint: str, trigger: str) -> StreamingQuery:
    """Start the query with its checkpoint: ``available_now`` processes what is
    there and stops, an interval such as ``1 minute`` goes on until stopped."""
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger == "available_now":
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=trigger).start()


def written_batches(spark: SparkSession, path: str) -> list[int]:
    """Ids of the micro-batches whose output under ``path`` is complete."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{BATCH}=*/_SUCCESS")
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done)
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in found or [])


def read_batches(spark: SparkSession, path: str, schema: T.StructType, after: int = -1) -> DataFrame:
    """Complete micro-batch outputs under ``path`` later than batch ``after``,
    with their ``batch`` id; an empty table when there are none."""
    full = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    ids = [i for i in written_batches(spark, path) if i > after]
    if not ids:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path).where(F.col(BATCH).between(ids[0], ids[-1]))


@dataclass(frozen=True)
class ChangeLog:
    """What each micro-batch changed, under ``path``, with regular totals.

    ``fold`` turns changes, which carry their ``batch`` id, into one row per
    key.  Reading takes the last totals and the few batches after them, so its
    cost does not grow with the age of the stream.  Batches up to the last
    totals are no longer read and may be deleted.
    """

    path: str
    schema: T.StructType
    fold: Callable[[DataFrame], DataFrame]
    totals_every: int = TOTALS_EVERY

    def write(self, changes: DataFrame, batch_id: int) -> None:
        """Write one batch; a repeated batch replaces its earlier output."""
        changes.write.mode("overwrite").parquet(f"{self.path}/changes/{BATCH}={batch_id}")
        if (batch_id + 1) % self.totals_every == 0:
            totals = self._fold_until(changes.sparkSession, batch_id)
            totals.write.mode("overwrite").parquet(f"{self.path}/totals/{BATCH}={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """One row per key, as of the last complete batch."""
        return self._fold_until(spark, None)

    def _fold_until(self, spark: SparkSession, batch_id: int | None) -> DataFrame:
        totals = [i for i in written_batches(spark, f"{self.path}/totals") if batch_id is None or i < batch_id]
        last = totals[-1] if totals else -1
        rows = read_batches(spark, f"{self.path}/changes", self.schema, after=last)
        if totals:
            before = read_batches(spark, f"{self.path}/totals", self.schema).where(F.col(BATCH) == last)
            rows = before.unionByName(rows)
        return self.fold(rows)


def latest(keys: Sequence[str], values: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """A fold that keeps the most recent value of each key."""

    def fold(changes: DataFrame) -> DataFrame:
        last = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
        return last.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])

    return fold
