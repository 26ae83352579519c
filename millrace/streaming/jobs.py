"""Streaming jobs over the raw line tables.

Each ``start_`` function takes ``(spark, tables_dir)``, starts a stream that
goes on until it is stopped, and returns its handle and its result so far.  The
``stream_`` job of the same name processes everything available, stops and
returns the result table.  Re-delivered lines are dropped by a
checkpointed ``dropDuplicates`` on the line key; that state holds one key
per distinct line, so large deployments should use the RocksDB state store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.functions import seconds_of_day
from millrace.plans.common import run_dir, table_path
from millrace.reports.mobility import time_at_stations
from millrace.sources import parse_access_log, parse_search_log, parse_station_records, read_valid_requests
from millrace.sources.lines import LINE_KEY
from millrace.sources.stations import DEFAULT_BOUNDS, accepted_records
from millrace.streaming.sinks import ChangeLog, RunningReport, batch_writer, latest, read_batches, run, stream_lines, until_done

# How often a running stream looks for new files.
DEFAULT_TRIGGER = "1 minute"

INGEST_COLUMNS = [
    "file_name", "offset", "remote_addr", "ts", "request", "status", "body_bytes_sent",
    "user_agent", "reject_reason",
]

ACCEPTED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("offset", T.LongType()),
        T.StructField("remote_addr", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("request", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body_bytes_sent", T.LongType()),
        T.StructField("user_agent", T.StringType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("offset", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reject_reason", T.StringType()),
    ]
)


def _schema(**cols: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(k, v) for k, v in cols.items()])


def start_access_log_ingest(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                            trigger: str = DEFAULT_TRIGGER,
                            max_files_per_trigger: int | None = None) -> RunningReport:
    """Parse arriving log lines into an accepted-requests table and a
    quarantine table of rejected raw lines; returns both, one row per line."""
    out = output_dir or run_dir(spark, "stream_access_log_ingest")
    lines = stream_lines(spark, table_path(tables_dir, "access_log"), max_files_per_trigger)
    parsed = parse_access_log(lines, distinct=False, keep_line=True).dropDuplicates(LINE_KEY)
    ok = F.col("reject_reason").isNull()
    writer = parsed.writeStream.foreachBatch(batch_writer({
        f"{out}/accepted": lambda b: b.where(ok).select(*ACCEPTED_SCHEMA.fieldNames()),
        f"{out}/quarantine": lambda b: b.where(~ok).select(*QUARANTINE_SCHEMA.fieldNames()),
    }))
    query = run(writer, f"{out}/_checkpoint", trigger)
    return RunningReport(query, lambda: read_ingested(spark, out))


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    """Accepted and rejected lines that an ingest stream has written to ``out``."""
    accepted = read_batches(spark, f"{out}/accepted", ACCEPTED_SCHEMA).withColumn(
        "reject_reason", F.lit(None).cast("string")
    )
    rejected = read_batches(spark, f"{out}/quarantine", QUARANTINE_SCHEMA)
    rejected = rejected.select(
        "file_name", "offset",
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in ACCEPTED_SCHEMA.fields[2:]],
        "reject_reason",
    )
    return accepted.select(*INGEST_COLUMNS).unionByName(rejected.select(*INGEST_COLUMNS))


def _running_counts(spark: SparkSession, counts: DataFrame, out: str, keys: Sequence[str],
                    values: Sequence[str], schema: T.StructType, trigger: str) -> RunningReport:
    log = ChangeLog(out, schema, latest(keys, values))
    writer = counts.writeStream.outputMode("update").foreachBatch(batch_writer({log: lambda b: b}))
    return RunningReport(run(writer, f"{out}/_checkpoint", trigger), lambda: log.read(spark))


def start_page_views(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                     trigger: str = DEFAULT_TRIGGER,
                     max_files_per_trigger: int | None = None) -> RunningReport:
    """Running ``(request, views)`` over all valid requests as lines arrive."""
    out = output_dir or run_dir(spark, "stream_page_views")
    lines = stream_lines(spark, table_path(tables_dir, "access_log"), max_files_per_trigger)
    valid = read_valid_requests(lines)
    counts = (
        valid.select("file_name", "offset", "request").dropDuplicates(LINE_KEY)
        .groupBy("request").agg(F.count(F.lit(1)).alias("views"))
    )
    schema = _schema(request=T.StringType(), views=T.LongType())
    return _running_counts(spark, counts, out, ["request"], ["views"], schema, trigger)


def start_daily_unique_visitors(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                                trigger: str = DEFAULT_TRIGGER,
                                max_files_per_trigger: int | None = None) -> RunningReport:
    """Running ``(day, visitors)``; late lines count on the day in their time."""
    out = output_dir or run_dir(spark, "stream_daily_unique_visitors")
    lines = stream_lines(spark, table_path(tables_dir, "access_log"), max_files_per_trigger)
    valid = read_valid_requests(lines)
    counts = (
        valid.select(F.to_date("ts").alias("day"), "remote_addr").dropDuplicates(["day", "remote_addr"])
        .groupBy("day").agg(F.count(F.lit(1)).alias("visitors"))
    )
    schema = _schema(day=T.DateType(), visitors=T.LongType())
    return _running_counts(spark, counts, out, ["day"], ["visitors"], schema, trigger)


def _station_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    lines = stream_lines(spark, table_path(tables_dir, "station_log"), max_files_per_trigger)
    return parse_station_records(lines, distinct=False)


def start_station_slot_users(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                             bounds: Sequence[int] = DEFAULT_BOUNDS,
                             trigger: str = DEFAULT_TRIGGER,
                             max_files_per_trigger: int | None = None) -> RunningReport:
    """Running ``(day, station, slot, users)`` on the day written in each record."""
    out = output_dir or run_dir(spark, "stream_station_slot_users")
    acc = accepted_records(_station_stream(spark, tables_dir, max_files_per_trigger), None, bounds)
    counts = (
        acc.select("day", "station", "slot", "imsi").dropDuplicates(["day", "station", "slot", "imsi"])
        .groupBy("day", "station", "slot").agg(F.count(F.lit(1)).alias("users"))
    )
    schema = _schema(day=T.DateType(), station=T.StringType(), slot=T.StringType(), users=T.LongType())
    return _running_counts(spark, counts, out, ["day", "station", "slot"], ["users"], schema, trigger)


def start_multi_sim_phones(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                           min_sims: int = 2, trigger: str = DEFAULT_TRIGGER,
                           max_files_per_trigger: int | None = None) -> RunningReport:
    """Phones seen with ``min_sims`` or more IMSIs, with sorted IMSIs and
    record counts, kept up to date as records arrive."""
    out = output_dir or run_dir(spark, "stream_multi_sim_phones")
    rows = (
        _station_stream(spark, tables_dir, max_files_per_trigger).where(F.col("n_fields") >= 2)
        .select("file_name", "offset", "phone", "imsi").dropDuplicates(LINE_KEY)
    )
    counts = rows.groupBy("phone").agg(
        F.collect_set("imsi").alias("imsis"), F.count(F.lit(1)).alias("n_records")
    )
    schema = _schema(phone=T.StringType(), imsis=T.ArrayType(T.StringType()), n_records=T.LongType())
    phones = _running_counts(spark, counts, out, ["phone"], ["imsis", "n_records"], schema, trigger)
    return RunningReport(phones.query, lambda: phones.result().where(F.size("imsis") >= min_sims).select(
        "phone", F.sort_array("imsis").alias("imsis"), "n_records"
    ))


def start_searches_per_user(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                            trigger: str = DEFAULT_TRIGGER,
                            max_files_per_trigger: int | None = None) -> RunningReport:
    """Accepted searches per user as lines arrive, rejected lines quarantined.

    Each micro-batch writes its per-user increments; the result sums them.
    """
    out = output_dir or run_dir(spark, "stream_searches_per_user")
    parsed = parse_search_log(
        stream_lines(spark, table_path(tables_dir, "search_log"), max_files_per_trigger), distinct=False,
        keep_line=True
    ).dropDuplicates(LINE_KEY)
    ok = F.col("reject_reason").isNull()
    log = ChangeLog(out, _schema(uid=T.StringType(), searches=T.LongType()), _summed_searches)
    writer = parsed.writeStream.foreachBatch(batch_writer({
        log: lambda b: b.where(ok).groupBy("uid").agg(F.count(F.lit(1)).alias("searches")),
        f"{out}/quarantine": lambda b: b.where(~ok).select(*QUARANTINE_SCHEMA.fieldNames()),
    }))
    return RunningReport(run(writer, f"{out}/_checkpoint", trigger), lambda: log.read(spark))


def _summed_searches(increments: DataFrame) -> DataFrame:
    return increments.groupBy("uid").agg(F.sum("searches").cast("bigint").alias("searches"))


# --- dwell time, finalised per slot --------------------------------------

DWELL_SCHEMA = _schema(
    day=T.DateType(), imsi=T.StringType(), slot=T.StringType(), station=T.StringType(),
    seconds=T.LongType(), minutes=T.DoubleType(),
)

POSITION_KEYS = ["day", "imsi", "slot", "slot_end", "sod"]

def start_dwell_time(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                     bounds: Sequence[int] = DEFAULT_BOUNDS, lateness: str = "1 day",
                     trigger: str = DEFAULT_TRIGGER, max_files_per_trigger: int | None = None,
                     bucket_seconds: int = 3600, flush_open: bool = False) -> RunningReport:
    """Dwell time per ``(day, imsi, slot, station)``, emitted once each slot
    has closed: when the event-time watermark (the latest record time minus
    ``lateness``) passes the slot end.  Until then state holds one position per
    subscriber and second, as a session that lasts to the end of its slot, so
    all positions of a slot leave state in the same micro-batch, which works
    out their dwell time.  Slots still open when the stream stops stay in the
    checkpointed state for a later run.  With ``flush_open`` the returned table
    also covers those open slots, computed from the checkpointed state as it
    stands (nothing is written for them, so a later run still emits them once
    they close).
    """
    out = output_dir or run_dir(spark, "stream_dwell_time")
    acc = accepted_records(_station_stream(spark, tables_dir, max_files_per_trigger), None, bounds)
    epoch_day = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date")).cast("bigint") * 86400
    sod = seconds_of_day("ts")
    # Wall-clock times read as UTC: a monotonic, zone-free event-time line.
    events = acc.select(
        "day", "imsi", "slot", "slot_end", "source", "station", sod.alias("sod"),
        F.timestamp_seconds(epoch_day + sod).alias("event_time"),
    ).withWatermark("event_time", lateness)
    rest_of_slot = F.make_interval(secs=F.col("slot_end") * 3600 - F.col("sod"))
    positions = events.groupBy(*POSITION_KEYS, F.session_window("event_time", rest_of_slot)).agg(
        F.max(F.struct("source", "station")).alias("last")
    )
    writer = positions.writeStream.outputMode("append").foreachBatch(batch_writer({
        f"{out}/dwell": lambda b: time_at_stations(
            b.select(*POSITION_KEYS, "last.*"), bucket_seconds=bucket_seconds
        ),
    }))
    query = run(writer, f"{out}/_checkpoint", trigger)
    return RunningReport(query, lambda: read_dwell(spark, out, flush_open))


def read_dwell(spark: SparkSession, out: str, flush_open: bool = False) -> DataFrame:
    """Dwell rows that a dwell stream has written to ``out``; with
    ``flush_open`` also those of slots still open in its state."""
    dwell = read_batches(spark, f"{out}/dwell", DWELL_SCHEMA).drop("batch")
    if flush_open:
        dwell = dwell.unionByName(time_at_stations(open_positions(spark, f"{out}/_checkpoint")))
    return dwell


def open_positions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Positions still waiting in a dwell stream's state, read with the state
    data source."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.select(*[f"key.{k}" for k in POSITION_KEYS], "value.max.*")


stream_access_log_ingest = until_done(start_access_log_ingest)
stream_page_views = until_done(start_page_views)
stream_daily_unique_visitors = until_done(start_daily_unique_visitors)
stream_station_slot_users = until_done(start_station_slot_users)
stream_multi_sim_phones = until_done(start_multi_sim_phones)
stream_searches_per_user = until_done(start_searches_per_user)
stream_dwell_time = until_done(start_dwell_time)
