"""millrace: batch and streaming log reports on Spark DataFrames.

The library turns raw log lines (web access logs, mobile-network station
records, search logs, vehicle registrations, weather readings and free
text) into typed tables and reports.  Every report is a composition of
built-in Spark SQL expressions so that Catalyst can prune, push down and
partially aggregate; nothing is collected to the driver.

Layout:
    functions  column expressions (field splitting, strict parsing, IPv4)
    sources    line parsers with reject tagging, report readers and writers
    operators  domain-neutral operators (shares, top-k, running totals,
               time slots, interval lookup, reject tallies)
    reports    domain reports, DataFrame in and DataFrame out
    plans      end-to-end jobs that read a folder of tables
    streaming  Structured Streaming forms of the ingest and running reports
"""

__version__ = "0.1.0"
