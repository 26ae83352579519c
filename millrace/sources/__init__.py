"""Line sources, parsers with reject tagging, and report sinks."""

from millrace.sources.access_log import parse_access_log, read_valid_requests, valid_requests
from millrace.sources.lines import LINE_SCHEMA, distinct_lines, read_lines, read_table
from millrace.sources.reports import read_report, save_table, write_report, write_split
from millrace.sources.search_log import parse_search_log
from millrace.sources.stations import parse_station_records, tag_station_rejects
from millrace.sources.vehicles import parse_vehicle_registrations
from millrace.sources.weather import parse_weather_readings

__all__ = [
    "LINE_SCHEMA",
    "distinct_lines",
    "parse_access_log",
    "parse_search_log",
    "parse_station_records",
    "parse_vehicle_registrations",
    "parse_weather_readings",
    "read_lines",
    "read_report",
    "read_valid_requests",
    "read_table",
    "save_table",
    "tag_station_rejects",
    "valid_requests",
    "write_report",
    "write_split",
]
