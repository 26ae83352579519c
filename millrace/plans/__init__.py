"""End-to-end jobs over a folder of tables.

Each job function takes ``(spark, tables_dir)`` and returns its result as a
DataFrame; jobs that publish reports also take an ``output_dir`` (by
default a new folder under the session's shared checkpoint folder).  The
``run_*`` functions are the same jobs with explicit input and output paths.
"""
