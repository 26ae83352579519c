"""Paths, output folders and publishing shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from millrace.scratch import run_dir, shared_dir
from millrace.sources.lines import read_lines, read_table
from millrace.sources.reports import save_table, write_report

__all__ = ["lines_of", "publish", "run_dir", "save_table", "shared_dir", "table_of", "table_path"]


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def lines_of(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Raw ``(file_name, offset, line)`` rows of one line table.

    The setting ``spark.millrace.spreadLines`` (a number of tasks, unset by
    default) deals the lines out first; see ``read_lines``.
    """
    tasks = spark.conf.get("spark.millrace.spreadLines", None)
    return read_lines(spark, table_path(tables_dir, name), spread=int(tasks) if tasks else None)


def table_of(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table of the folder."""
    return read_table(spark, table_path(tables_dir, name))


def publish(
    df: DataFrame,
    output_dir: str,
    name: str,
    sep: str = "\t",
    mode: str = "overwrite",
    order: Sequence[str | Column] | None = None,
    parts: int | None = None,
) -> DataFrame:
    """Save ``df`` once as a typed table and write its text report from it.

    The result is computed a single time: the report is rendered from the
    saved table, which is also what the caller gets back.
    """
    table = save_table(df, f"{output_dir}/{name}.parquet")
    report = table.orderBy(*order) if order else table
    write_report(report, f"{output_dir}/{name}", sep=sep, mode=mode, parts=parts)
    return table
