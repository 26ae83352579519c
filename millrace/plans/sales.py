"""Vehicle registration jobs over the ``vehicle_registrations`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.plans.common import lines_of, publish, run_dir
from millrace.reports import sales as S
from millrace.sources import parse_vehicle_registrations as parse_lines
from millrace.sources import read_report, write_report

REPORT_MONTH = 4

COUNTY_SCHEMA = "city string, county string, quantity bigint"


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_lines(lines_of(spark, tables_dir, "vehicle_registrations"), distinct=False)


def parse_vehicle_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrations split into positional fields with their field count, one row per line."""
    return parse_lines(lines_of(spark, tables_dir, "vehicle_registrations"))


def vehicle_use_share_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Count and share of passenger and commercial registrations, published."""
    out = output_dir or run_dir(spark, "vehicle_use_share")
    return publish(S.vehicle_use_share(_parsed(spark, tables_dir)), out, "vehicle_use_share")


def monthly_sales_share_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Quantity per month and its share, published in month order."""
    out = output_dir or run_dir(spark, "monthly_sales_share")
    return publish(S.monthly_sales_share(_parsed(spark, tables_dir)), out, "monthly_sales_share",
                   order=["month"], parts=1)


def county_sales_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                     month: int = REPORT_MONTH) -> DataFrame:
    """April quantity per city and county on complete registrations, published."""
    out = output_dir or run_dir(spark, "county_sales")
    return publish(S.county_sales(_parsed(spark, tables_dir), month), out, "county_sales")


def city_sales_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                   month: int = REPORT_MONTH) -> DataFrame:
    """Write the county report, re-read it from its part files, and write
    the city report rolled up from it."""
    out = output_dir or run_dir(spark, "city_sales")
    publish(S.county_sales(_parsed(spark, tables_dir), month), out, "county_sales")
    county = read_report(spark, f"{out}/county_sales", COUNTY_SCHEMA)
    return publish(S.city_sales(county), out, "city_sales")


def buyer_gender_share_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Share of male and female buyers on complete registrations, published."""
    out = output_dir or run_dir(spark, "buyer_gender_share")
    return publish(S.buyer_gender_share(_parsed(spark, tables_dir)), out, "buyer_gender_share")


def model_ownership_counts_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Registrations per model and ownership on complete rows, published."""
    out = output_dir or run_dir(spark, "model_ownership_counts")
    return publish(S.model_ownership_counts(_parsed(spark, tables_dir)), out, "model_ownership_counts")


def monthly_county_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity per month, city and county on complete registrations."""
    return S.monthly_county_sales(_parsed(spark, tables_dir))


def city_county_rollup(spark: SparkSession, tables_dir: str, month: int = REPORT_MONTH) -> DataFrame:
    """April quantity per county and per city in one result, no grand total."""
    return S.city_county_rollup(S.county_sales(_parsed(spark, tables_dir), month))


def county_sales_all_rows(spark: SparkSession, tables_dir: str, month: int = REPORT_MONTH) -> DataFrame:
    """April quantity per city and county, including rows without buyer gender."""
    return S.county_sales(_parsed(spark, tables_dir), month, complete_only=False)


def model_ownership_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrations per model and ownership with their share of all counted rows."""
    return S.model_ownership_share(S.model_ownership_counts(_parsed(spark, tables_dir)))


def county_sales_share(spark: SparkSession, tables_dir: str, month: int = REPORT_MONTH) -> DataFrame:
    """April county quantities with their share of the city and of all counties."""
    return S.county_sales_share(S.county_sales(_parsed(spark, tables_dir), month))


def report_round_trip(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                      parts: int = 3) -> DataFrame:
    """Write the county report as several tab-separated part files and read
    it back, typed, from the part files only (the success marker written
    beside them is skipped)."""
    out = output_dir or run_dir(spark, "report_round_trip")
    county = S.county_sales(_parsed(spark, tables_dir), REPORT_MONTH)
    path = write_report(county, f"{out}/county_sales", parts=parts)
    return read_report(spark, path, COUNTY_SCHEMA).select(
        "city", "county", F.col("quantity").cast("bigint")
    )


def _detailed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_lines(lines_of(spark, tables_dir, "vehicle_registrations"), distinct=False, details=True)


def province_monthly_sales_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Quantity per month of every province and year with its share of that year, published in month order."""
    out = output_dir or run_dir(spark, "province_monthly_sales")
    return publish(S.province_monthly_sales(_detailed(spark, tables_dir)), out, "province_monthly_sales",
                   order=["province", "year", "month"])


def vehicle_type_sales_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Registrations per model, ownership and vehicle type with their share of all, published."""
    out = output_dir or run_dir(spark, "vehicle_type_sales")
    return publish(S.vehicle_type_sales(_detailed(spark, tables_dir)), out, "vehicle_type_sales")


def brand_market_share_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every brand's share of each month's sales beside its quantity of the month before, published in month order."""
    out = output_dir or run_dir(spark, "brand_market_share")
    return publish(S.brand_market_share(_detailed(spark, tables_dir)), out, "brand_market_share",
                   order=["year", "month", F.desc("quantity"), "brand"])


def brand_buyer_profile_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Buyers' median age, the share of women and the favourite model of every brand, published."""
    out = output_dir or run_dir(spark, "brand_buyer_profile")
    parsed = parse_lines(lines_of(spark, tables_dir, "vehicle_registrations"), distinct=False, details=True)
    return publish(S.brand_buyer_profile(parsed), out, "brand_buyer_profile", order=["brand"])
