"""Approximate distinct counts from mergeable HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 buckets: about 0.8% relative standard error once a sketch leaves its
# exact list mode, and at most 16 KiB per group.
DEFAULT_LG_CONFIG_K = 14


def approx_distinct(c: Column | str, lg_config_k: int = DEFAULT_LG_CONFIG_K) -> Column:
    """Aggregate estimating the number of distinct values, as double.

    A DataSketches HLL sketch is built per group with map-side partial
    merging.  Small groups stay in the sketch's list mode, which is exact in
    practice and tiny; large groups use fixed-size HLL registers.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k)).cast("double")
