"""Data-quality tallies of rejected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reject_counts(df: DataFrame, reason: str = "reject_reason") -> DataFrame:
    """Rows per non-NULL reject reason, as ``(reject_reason, n)``."""
    return (
        df.where(F.col(reason).isNotNull())
        .groupBy(F.col(reason).alias("reject_reason"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
