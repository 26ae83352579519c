"""The operators applied to a folder of tables, each with its production settings."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import (
    decontamination, mixing, near_duplicates, packing, page_text, personal_data, quality, secret_scan, sharding,
    site_lines, token_alignment, token_files, tokens,
)
from millrace.operators.joins import bounded_broadcast
from millrace.plans.common import run_dir, table_of
from millrace.sources.reports import save_table


def _is_kind(kind: str) -> Callable[[Column], Column]:
    return lambda finding: finding["kind"] == kind


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, from one scan with a new ledger.

    Per document: the number of spans of each base kind, a digest of the base
    spans, and all spans as ``kind:start:end``.
    """
    docs = table_of(spark, tables_dir, "documents")
    found = secret_scan.scan_versions(docs, f"{run_dir(spark, 'secret-ledger')}/ledger.parquet", ["doc_id"])
    kinds = [r.kind for r in secret_scan.BASE_RULES]
    base = F.filter("findings", lambda f: f["kind"].isin(kinds))
    return found.select(
        "doc_id",
        *[F.size(F.filter("findings", _is_kind(k))).cast("long").alias(f"n_{k}") for k in kinds],
        F.sha2(secret_scan.span_text(base), 256).alias("base_sha256"),
        secret_scan.span_text(F.col("findings")).alias("spans"),
    )


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """Every document's shard, with shards of near-equal bytes."""
    work = run_dir(spark, "shards")
    text = F.coalesce("text", F.lit(""))
    records = save_table(
        table_of(spark, tables_dir, "documents").select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            sharding.virtual_slot("doc_id").alias("virtual_slot"),
        ),
        f"{work}/records.parquet",
    )
    assigned = sharding.assign_slots(sharding.slot_sizes(records), shards)
    slot_map = sharding.save_slot_map(spark, f"{work}/slot_map.parquet", assigned, version=1)
    return sharding.place_records(records, slot_map, ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def token_file_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and describe each from the files."""
    path = f"{run_dir(spark, 'tokens')}/tokens.parquet"
    tokenizer = tokens.load_tokenizer(spark, "word_bpe_49k.json")
    token_files.write_token_files(table_of(spark, tables_dir, "documents"), path, tokenizer, end_id=2)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_documents(spark: SparkSession, tables_dir: str, capacity: int = 2048) -> DataFrame:
    """The place of every piece of every document in sequences of ``capacity`` tokens."""
    tokenizer = tokens.load_tokenizer(spark, "byte_bpe_50k.json")
    pieces = packing.cut_documents(table_of(spark, tables_dir, "documents"), tokenizer, end_id=0, capacity=capacity)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack_pieces(digests, capacity)


def pack_stage(spark: SparkSession, docs: DataFrame, tables_dir: str, capacity: int = 2048) -> DataFrame:
    """Pack ``docs`` into sequences of ``capacity`` tokens."""
    tokenizer = tokens.load_tokenizer(spark, "byte_bpe_50k.json")
    return packing.pack_pieces(packing.cut_documents(docs, tokenizer, end_id=0, capacity=capacity), capacity)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and the quality verdict of every document."""
    docs = table_of(spark, tables_dir, "documents")
    model = quality.fit_line_model(docs, table_of(spark, tables_dir, "labels"))
    return quality.judge_quality(docs, model, ["doc_id"]).select("row.doc_id", "quality.*")


def quality_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the quality rules keep."""
    model = quality.fit_line_model(docs, table_of(spark, tables_dir, "labels"))
    return quality.judge_quality(docs, model, docs.columns).where("quality.kept").select("row.*")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, at 85 percent of three-word shingles."""
    similarity = near_duplicates.Similarity(words=3, percent=85)
    groups = near_duplicates.group_near_duplicates(table_of(spark, tables_dir, "documents"), similarity)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, as counts and spans."""
    found = personal_data.find_personal_data(table_of(spark, tables_dir, "documents"))
    counts = [f"n_{k}" for k in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2("plain", 256).alias("base_sha256"), "spans")


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without lines that ten sites or more share."""
    cleaned = site_lines.remove_shared_lines(table_of(spark, tables_dir, "documents"))
    return cleaned.select("row.doc_id", "row.text", "n_removed")


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs


def line_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` without boilerplate lines; every document stays."""
    return _with_length(site_lines.remove_shared_lines(docs).select("row.*"))


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id.

    Of rows that repeat an id one stays; rows without an id all stay.
    """
    groups = near_duplicates.group_near_duplicates(docs)
    dropped = groups.where("doc_id <> component_id").select("doc_id").distinct()
    repeated = docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id")
    work = run_dir(spark, "single")
    dropped = save_table(dropped, f"{work}/dropped.parquet")
    repeated = save_table(repeated.join(dropped, "doc_id", "left_anti"), f"{work}/repeated.parquet")
    single = docs.join(bounded_broadcast(repeated), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    rest = docs.join(bounded_broadcast(dropped.union(repeated)), "doc_id", "left_anti")
    return rest.select(docs.columns).union(single.select(docs.columns))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and the benchmark items that they hold."""
    return decontamination.find_leaks(
        table_of(spark, tables_dir, "documents"), table_of(spark, tables_dir, "benchmark")
    )


def decontamination_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    leaks = decontamination.find_leaks(docs, table_of(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    leaks = save_table(leaks, f"{run_dir(spark, 'leaks')}/leaks.parquet")
    return docs.join(bounded_broadcast(leaks), "doc_id", "left_anti").select(docs.columns)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = page_text.extract_text(table_of(spark, tables_dir, "pages"), page_text.fit_page_model())
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def document_mix(
    spark: SparkSession, tables_dir: str, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3
) -> DataFrame:
    """How many words of every document a mix of all sources takes.

    The sources weigh ``weights`` in turn by name, NULL last; the mix has as many
    words as the documents, and none more than ``max_repeats`` times.
    """
    documents = mixing.measure_documents(table_of(spark, tables_dir, "documents"), ["doc_id"])
    weighted = mixing.cyclic_weights(mixing.source_sizes(documents), weights)
    drawn = mixing.draw_copies(documents, mixing.share_out(weighted, max_repeats))
    return drawn.select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer correspond in every document."""
    docs = table_of(spark, tables_dir, "documents")
    tokenizers = token_alignment.load_tokenizers(spark, "byte_bpe_50k.json", "piece_bpe_32k.model")
    measures, _ = token_alignment.align_tokenizers(docs, *tokenizers)
    return token_alignment.measures_of(docs, measures, ["doc_id"]).select(
        "row.doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256")
    )
