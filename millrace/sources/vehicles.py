"""Vehicle registration parser: 39 comma-separated, unquoted fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import field_count, nth_field, parse_int, parse_long, strip_control
from millrace.sources.lines import distinct_lines

PARSED_COLUMNS = [
    "file_name", "offset", "n_fields", "month", "city", "county", "model", "ownership",
    "usage", "quantity", "gender",
]

# Columns that ``details=True`` adds.
DETAIL_COLUMNS = ["province", "year", "brand", "vehicle_type", "birth_year"]

# Field positions read by the sales reports.
MONTH, CITY, COUNTY, MODEL, OWNERSHIP, USAGE, QUANTITY, GENDER = 1, 2, 3, 5, 9, 10, 11, 38
PROVINCE, YEAR, BRAND, VEHICLE_TYPE, BIRTH_YEAR = 0, 4, 7, 8, 37

COMPLETE_FIELDS = 39


def parse_vehicle_registrations(lines: DataFrame, distinct: bool = True, details: bool = False) -> DataFrame:
    """Split registrations into positional fields.

    The line is stripped of characters up to U+0020 at both ends, split on
    commas without quoting, and trailing empty fields are dropped; ``n_fields``
    counts what is left, so organisations (no birth year or gender) have 37.
    A missing position is NULL, an empty field is ``''``.  ``month`` and
    ``quantity`` are NULL unless they are integers (``'04'`` is 4).
    ``details`` adds the province, the brand, the vehicle type, and the years of
    registration and of the buyer's birth (NULL unless integers).
    """
    staged = lines.select("file_name", "offset", strip_control(F.col("line")).alias("t"))
    staged = staged.withColumn("n_fields", field_count(F.col("t"), ","))

    def f(i: int) -> Column:
        return nth_field(F.col("t"), ",", i, F.col("n_fields"))

    parsed = staged.select(
        "file_name",
        "offset",
        "n_fields",
        parse_int(f(MONTH)).alias("month"),
        f(CITY).alias("city"),
        f(COUNTY).alias("county"),
        f(MODEL).alias("model"),
        f(OWNERSHIP).alias("ownership"),
        f(USAGE).alias("usage"),
        parse_long(f(QUANTITY)).alias("quantity"),
        f(GENDER).alias("gender"),
        *([f(PROVINCE).alias("province"), parse_int(f(YEAR)).alias("year"), f(BRAND).alias("brand"), f(VEHICLE_TYPE).alias("vehicle_type"),
            parse_int(f(BIRTH_YEAR)).alias("birth_year")]
          if details else []),
    )
    return distinct_lines(parsed) if distinct else parsed
