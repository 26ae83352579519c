"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and its result is
written as a table before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.llm import jobs
from millrace.plans.common import run_dir, table_of
from millrace.sources.reports import save_table

STAGES = [
    ("quality rules", jobs.quality_stage),
    ("line de-duplication", jobs.line_stage),
    ("near-duplicates", jobs.near_duplicate_stage),
    ("benchmark decontamination", jobs.decontamination_stage),
    ("sequence packing", jobs.pack_stage),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    work = run_dir(spark, "corpus")
    docs = table_of(spark, tables_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = save_table(stage(spark, docs, tables_dir), f"{work}/stage-{i}.parquet")
    return docs
