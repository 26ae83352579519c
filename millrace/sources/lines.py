"""Raw line tables.

Every raw input is a table of ``(file_name, offset, line)``: one row per
line of a delivered text file.  A file delivered twice repeats its rows, so
``(file_name, offset)`` identifies a line and equal keys are exact copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("offset", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

LINE_KEY = ["file_name", "offset"]


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table, with a declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_lines(spark: SparkSession, path: str, fmt: str = "parquet", spread: int | None = None) -> DataFrame:
    """Read raw lines as ``(file_name, offset, line)``.

    ``fmt='parquet'`` reads a line table with the declared schema.
    ``fmt='text'`` reads plain text files: ``file_name`` is the base name of
    each file and, since the text source exposes no byte positions,
    ``offset`` is a unique line number instead.  It follows from the file
    splits and the order of rows, so a retried task repeats it; equal lines
    stay separate lines, and re-delivered copies of a text file are not
    recognised as copies.

    Reading starts no job and writes nothing.  ``spread`` is for a small table
    in one unsplittable piece, which one task would parse alone: the lines are
    copied to the checkpoint folder in that many parts first.  (After a plain
    repartition the parsers' filters would still run in the one scan task.)
    """
    if fmt == "parquet":
        lines = read_table(spark, path, LINE_SCHEMA)
    elif fmt == "text":
        lines = spark.read.text(path).select(
            F.col("_metadata.file_name").alias("file_name"),
            F.monotonically_increasing_id().alias("offset"),
            F.col("value").alias("line"),
        )
    else:
        raise ValueError(f"unknown line format {fmt!r}")
    return lines.repartition(spread).checkpoint() if spread else lines


def distinct_lines(df: DataFrame) -> DataFrame:
    """One row per ``(file_name, offset)``: drops copies of re-delivered lines.

    ``df`` must hold the line key and only columns derived from the line, so
    copies are whole-row duplicates and a plain ``distinct`` (a hash
    aggregate with map-side combining) removes them.  Apply it after
    projecting the columns a report needs, so the shuffle carries narrow
    rows rather than whole raw lines.
    """
    missing = [k for k in LINE_KEY if k not in df.columns]
    if missing:
        raise ValueError(f"distinct_lines needs the line key columns, missing {missing}")
    return df.distinct()
