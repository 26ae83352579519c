"""Report sinks and readers: delimited text reports and Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text written for NULL, so that an empty string and NULL stay distinct.
NULL_TEXT = "\\N"

# Spark's writer would drop white space around values.
_AS_IS = {"nullValue": NULL_TEXT, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _text_ready(df: DataFrame) -> DataFrame:
    """Render array, map and struct columns as JSON so a delimited file can hold them."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_report(
    df: DataFrame,
    path: str,
    sep: str = "\t",
    mode: str = "overwrite",
    parts: int | None = None,
    header: bool = False,
) -> str:
    """Write a result as delimited text part files under ``path``.

    ``mode='overwrite'`` replaces earlier output; ``'errorifexists'`` fails
    when the folder exists.  ``parts`` fixes the number of part files; one part
    keeps the order of ``df``.  Values holding the separator,
    quotes or newlines are quoted and NULL is written as ``\\N``, so
    ``read_report`` restores every value exactly.
    """
    out = _text_ready(df)
    if parts is not None:
        out = out.coalesce(1) if parts == 1 else out.repartition(parts)
    out.write.mode(mode).option("sep", sep).option("header", header).options(**_AS_IS).csv(path)
    return path


def read_report(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    sep: str = "\t",
    prefix: str = "part-",
    recursive: bool = False,
) -> DataFrame:
    """Load a delimited report as a typed table from all of its part files.

    Only files whose names start with ``prefix`` are read, so markers and
    notes next to the parts are ignored.  Quoted values may span lines.  ``recursive`` also reads part files
    in sub-folders (as written by ``write_split`` with folders).
    """
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", False)
        .option("mode", "FAILFAST")
        .option("multiLine", True)
        .option("nullValue", NULL_TEXT)
        .option("pathGlobFilter", f"{prefix}*")
        .option("recursiveFileLookup", recursive)
        .csv(path)
    )


def write_split(
    df: DataFrame,
    path: str,
    files: int,
    by: Sequence[str | Column],
    sort_by: Sequence[str | Column] = (),
    folder_key: str | None = None,
    sep: str = "\t",
    mode: str = "overwrite",
) -> str:
    """Write a report split into ``files`` sorted files by key.

    Rows are hash-partitioned on ``by``, so every key lands in exactly one
    file, and each file is sorted by ``sort_by``.  With ``folder_key`` (a
    column of ``df`` holding a small group number) each group gets its own
    sub-folder holding exactly one file.
    """
    out = df.repartition(files, *by)
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    out = _text_ready(out)
    writer = out.write.mode(mode).option("sep", sep).option("header", False).options(**_AS_IS)
    if folder_key is not None:
        writer = writer.partitionBy(folder_key)
    writer.csv(path)
    return path


def save_table(df: DataFrame, path: str, mode: str = "overwrite",
               partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a Parquet table and return the table read back.

    Reading the written table back cuts the lineage: later actions on the
    result do not recompute the plan that produced it.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    spark = df.sparkSession
    back = spark.read.parquet(path)
    return back.select(*df.columns)
