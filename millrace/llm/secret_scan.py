"""Secret scans over all versions of files, with a ledger of scanned content.

A version's text is addressed by its SHA-256.  The ledger remembers which
rules have seen which content, so each scan reads only content that some rule
has not seen, however many paths and versions share it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from millrace.plans.common import run_dir
from millrace.sources.reports import save_table


@dataclass(frozen=True)
class SecretRule:
    """A pattern for one kind of secret.

    Matches are leftmost and non-overlapping.  A match counts when its group
    ``group`` has at least ``min_chars`` characters.  Give a changed rule a new
    ``version``: content is then scanned again for it.
    """

    kind: str
    pattern: str
    min_chars: int = 1
    group: int = 0
    version: int = 1

    @property
    def id(self) -> str:
        return f"{self.kind}@{self.version}"


ASSIGNMENT = SecretRule(
    "assign",
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    min_chars=6,
    group=2,
)
ACCESS_KEY = SecretRule("access", r"AKIA[A-Z0-9]{16,}", min_chars=20)
HEX_KEY = SecretRule("hex", r"[0-9a-f]{24,}", min_chars=24)
# Kinds with a fixed form of their own.
PRIVATE_KEY = SecretRule("private_key", r"-----BEGIN (?:[A-Z]+ ){0,3}PRIVATE KEY-----")
SIGNED_TOKEN = SecretRule("signed_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}")

BASE_RULES = (ASSIGNMENT, ACCESS_KEY, HEX_KEY)
ALL_RULES = (*BASE_RULES, PRIVATE_KEY, SIGNED_TOKEN)

SPANS = "array<struct<start_at: long, rank: int, end_at: long, kind: string>>"
LEDGER_COLUMNS = f"blob_id string, rules array<string>, findings {SPANS}"

# Matches gathered at a time.
BLOCK = 256


def _no_spans() -> Column:
    return F.array().cast(SPANS)


def find_secrets(text: Column, rule: SecretRule, rank: int) -> Column:
    """The spans of ``rule`` in ``text``, in code points with exclusive ends.

    The text between matches gives their places: a running length over
    alternating gaps and matches.  An array that grows is copied at each step,
    so matches are gathered in blocks and the blocks put together at the end.
    """
    pattern = F.lit(rule.pattern)
    pieces = F.transform(
        F.arrays_zip(
            F.split(text, rule.pattern, -1).alias("gap"),
            F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
            F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
        ),
        lambda p: F.struct(
            F.char_length(p["gap"]).cast("long").alias("gap"),
            F.coalesce(F.char_length(p["match"]), F.lit(0)).cast("long").alias("match"),
            (F.char_length(p["value"]) >= rule.min_chars).alias("kept"),
        ),
    )

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["gap"]
        end = start + piece["match"]
        span = F.struct(
            start.alias("start_at"), F.lit(rank).alias("rank"), end.alias("end_at"), F.lit(rule.kind).alias("kind")
        )
        found = F.when(piece["kept"], F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    def block_step(state: Column, block: Column) -> Column:
        end = F.aggregate(block, state["at"], lambda at, p: at + p["gap"] + p["match"])
        first = F.struct(state["at"].alias("at"), _no_spans().alias("found"))
        found = F.aggregate(block, first, step, lambda s: s["found"])
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(found)).alias("found"))

    def spans(pieces: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(1), F.size(pieces), F.lit(BLOCK)), lambda i: F.slice(pieces, i, BLOCK))
        none = F.array().cast(f"array<{SPANS}>")
        first = F.struct(F.lit(0).cast("long").alias("at"), none.alias("found"))
        return F.flatten(F.aggregate(blocks, first, block_step, lambda s: s["found"]))

    # Inside the array of one, the pieces are taken from the text only once.
    found = F.get(F.transform(F.array(pieces), spans), F.lit(0))
    return F.when(text.rlike(rule.pattern), found).otherwise(_no_spans())


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at ``path``; empty before the first scan."""
    try:
        return spark.read.schema(LEDGER_COLUMNS).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER_COLUMNS)


def scan_versions(
    versions: DataFrame, ledger_path: str, path: Sequence[str], text: str = "text",
    rules: Sequence[SecretRule] = ALL_RULES,
) -> DataFrame:
    """Scan what the ledger lacks, append it there, and return all findings by path.

    ``path`` names the columns that identify a version.  Returns one row per
    row of ``versions``: those columns, ``blob_id`` and ``findings``, sorted by
    start and then by the order of ``rules``.  A NULL text counts as empty.
    Repeated rows each get their findings, and other columns are ignored.
    """
    spark = versions.sparkSession
    work = run_dir(spark, "secret-scan")
    whole = F.coalesce(F.col(text), F.lit(""))
    named = versions.select(
        *path, F.sha2(whole, 256).alias("blob_id"), F.xxhash64(*path).alias("_path_hash"), whole.alias("_text")
    )
    paths = save_table(named.drop("_text"), f"{work}/paths.parquet")

    ids = [r.id for r in rules]
    seen = read_ledger(spark, ledger_path).select("blob_id", F.explode("rules").alias("rule")).where(F.col("rule").isin(ids))
    seen = seen.groupBy("blob_id").agg(F.collect_set("rule").alias("_seen"))
    # One carrier of each blob is read; the path in the key spreads the copies.
    unseen = (
        paths.groupBy("blob_id").agg(F.min("_path_hash").alias("_path_hash"))
        .join(seen, "blob_id", "left")
        .withColumn("_todo", F.array_except(F.array(*map(F.lit, ids)), F.coalesce("_seen", F.array().cast("array<string>"))))
        .where(F.size("_todo") > 0)
        .select("blob_id", "_path_hash", "_todo")
    )
    carriers = named.drop(*path).join(unseen, ["blob_id", "_path_hash"])
    spans = [
        F.when(F.array_contains("_todo", r.id), find_secrets(F.col("_text"), r, i)).otherwise(_no_spans())
        for i, r in enumerate(rules)
    ]
    scanned = carriers.select("blob_id", F.col("_todo").alias("rules"), F.concat(*spans).alias("findings"))
    scanned.write.mode("append").parquet(ledger_path)

    # A path that occurs twice was scanned twice, so findings are made distinct.
    found = (
        read_ledger(spark, ledger_path)
        .select("blob_id", "rules", F.explode("findings").alias("_f"))
        .where(F.col("_f.kind").isin([r.kind for r in rules]))
        .where(F.exists("rules", lambda x: (F.substring_index(x, "@", 1) == F.col("_f.kind")) & x.isin(ids)))
        .groupBy("blob_id")
        .agg(F.array_sort(F.collect_set("_f")).alias("findings"))
    )
    found = save_table(found, f"{work}/findings.parquet")
    return paths.drop("_path_hash").join(found, "blob_id", "left").select(
        *path, "blob_id", F.coalesce("findings", F.array().cast(found.schema["findings"].dataType)).alias("findings")
    )


def span_text(findings: Column) -> Column:
    """Findings as ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start_at"].cast("string"), f["end_at"].cast("string"))), ","
    )
