"""Structured Streaming forms of the ingest and running reports.

Every job reads its line table as a file stream with a declared schema,
keeps its progress in a checkpoint folder, and writes each micro-batch to
its own ``batch=<id>`` partition with overwrite.  A batch replayed after a
restart therefore replaces its own output instead of adding to it, and the
checkpointed de-duplication state keeps re-delivered lines from counting
twice.  ``stream_`` jobs process what is there, stop and return the result;
``start_`` functions go on until stopped and let the result be read meanwhile.
"""

from millrace.streaming.jobs import (
    start_access_log_ingest,
    start_daily_unique_visitors,
    start_dwell_time,
    start_multi_sim_phones,
    start_page_views,
    start_searches_per_user,
    start_station_slot_users,
    stream_access_log_ingest,
    stream_daily_unique_visitors,
    stream_dwell_time,
    stream_multi_sim_phones,
    stream_page_views,
    stream_searches_per_user,
    stream_station_slot_users,
)

__all__ = [
    "start_access_log_ingest",
    "start_daily_unique_visitors",
    "start_dwell_time",
    "start_multi_sim_phones",
    "start_page_views",
    "start_searches_per_user",
    "start_station_slot_users",
    "stream_access_log_ingest",
    "stream_daily_unique_visitors",
    "stream_dwell_time",
    "stream_multi_sim_phones",
    "stream_page_views",
    "stream_searches_per_user",
    "stream_station_slot_users",
]
