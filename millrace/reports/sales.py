"""Vehicle registration reports over parsed registrations.

Input: ``sources.parse_vehicle_registrations``.  Complete registrations
have all 39 fields, which means a non-empty buyer gender.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.shares import share_of_total, with_share
from millrace.scratch import keep
from millrace.sources.lines import distinct_lines
from millrace.sources.vehicles import COMPLETE_FIELDS

# Usage value of non-commercial (passenger) vehicles.
NON_COMMERCIAL = "非营运"
# Buyer genders: male, female.
MALE, FEMALE = "男性", "女性"


def _complete() -> F.Column:
    return F.col("n_fields") == COMPLETE_FIELDS


def complete_sales(parsed: DataFrame) -> DataFrame:
    """Registrations with all 39 fields (which means a buyer gender is given)."""
    return parsed.where(_complete())


def classify_vehicle_use(parsed: DataFrame) -> DataFrame:
    """Rows with 11+ fields plus ``vehicle_class``: ``passenger`` when usage is
    exactly non-commercial, ``commercial`` otherwise (blank usage too)."""
    cls = F.when(F.col("usage") == NON_COMMERCIAL, "passenger").otherwise("commercial")
    return parsed.where(F.col("n_fields") >= 11).withColumn("vehicle_class", cls)


def vehicle_use_share(parsed: DataFrame) -> DataFrame:
    """``(vehicle_class, n, share)`` of registrations with 11+ fields."""
    rows = distinct_lines(classify_vehicle_use(parsed).select("file_name", "offset", "vehicle_class"))
    return share_of_total(rows, ["vehicle_class"])


def monthly_sales_share(parsed: DataFrame) -> DataFrame:
    """``(month, quantity, share)``: quantity per numeric month."""
    rows = distinct_lines(
        parsed.where(F.col("month").isNotNull() & F.col("quantity").isNotNull())
        .select("file_name", "offset", "month", "quantity")
    )
    return share_of_total(rows, ["month"], weight="quantity", n_name="quantity")


def county_sales(parsed: DataFrame, month: int = 4, complete_only: bool = True) -> DataFrame:
    """``(city, county, quantity)`` for one month.

    ``complete_only`` keeps 39-field rows and skips rows without quantity;
    otherwise every row of the month with a city and county counts and the
    quantity sums whatever is present.
    """
    cond = F.col("month") == month
    if complete_only:
        cond = cond & _complete() & F.col("quantity").isNotNull()
    else:
        cond = cond & F.col("city").isNotNull() & F.col("county").isNotNull()
    rows = distinct_lines(parsed.where(cond).select("file_name", "offset", "city", "county", "quantity"))
    return rows.groupBy("city", "county").agg(F.sum("quantity").cast("bigint").alias("quantity"))


def monthly_county_sales(parsed: DataFrame) -> DataFrame:
    """``(month, city, county, quantity)`` on complete rows, every month."""
    rows = distinct_lines(
        parsed.where(_complete() & F.col("month").isNotNull() & F.col("quantity").isNotNull())
        .select("file_name", "offset", "month", "city", "county", "quantity")
    )
    return rows.groupBy("month", "city", "county").agg(
        F.sum("quantity").cast("bigint").alias("quantity")
    )


def city_sales(county: DataFrame) -> DataFrame:
    """``(city, quantity)`` rolled up from a county report."""
    return county.groupBy("city").agg(F.sum("quantity").cast("bigint").alias("quantity"))


def city_county_rollup(county: DataFrame) -> DataFrame:
    """``(level, city, county, quantity)``: county rows and city subtotals in
    one ROLLUP, without the grand total."""
    r = county.rollup("city", "county").agg(
        F.sum("quantity").cast("bigint").alias("quantity"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, "county").otherwise("city")
    return r.where(F.col("_gid") < 3).select(level.alias("level"), "city", "county", "quantity")


def county_sales_share(county: DataFrame) -> DataFrame:
    """County rows with ``city_share`` and ``total_share`` (NULL on a zero total)."""
    city_total = F.sum("quantity").over(Window.partitionBy("city"))
    total = county.select(F.sum("quantity")).scalar()
    return county.select(
        "city", "county", "quantity",
        F.try_divide(F.col("quantity").cast("double"), city_total.cast("double")).alias("city_share"),
        F.try_divide(F.col("quantity").cast("double"), total.cast("double")).alias("total_share"),
    )


def buyer_gender_share(parsed: DataFrame) -> DataFrame:
    """``(gender, n, share)`` among complete rows with a male or female buyer."""
    rows = distinct_lines(
        parsed.where(_complete() & F.col("gender").isin(MALE, FEMALE))
        .select("file_name", "offset", "gender")
    )
    return share_of_total(rows, ["gender"])


def model_ownership_counts(parsed: DataFrame, complete_only: bool = True) -> DataFrame:
    """``(model, ownership, n)``: rows (not quantity) per model and ownership."""
    p = parsed.where(_complete()) if complete_only else parsed
    rows = distinct_lines(p.select("file_name", "offset", "model", "ownership"))
    return rows.groupBy("model", "ownership").agg(F.count(F.lit(1)).alias("n"))


def model_ownership_share(counts: DataFrame) -> DataFrame:
    """Model and ownership counts with their share of all counted rows."""
    return with_share(counts, "n")


def province_monthly_sales(detailed: DataFrame) -> DataFrame:
    """``(province, year, month, quantity, share)``: quantity per month and its
    share of the province's year (NULL when that sum is 0).

    Needs registrations parsed with ``details``.  Rows without an integer
    year, month or quantity are left out.
    """
    rows = distinct_lines(
        detailed.where("year IS NOT NULL AND month IS NOT NULL AND quantity IS NOT NULL")
        .select("file_name", "offset", "province", "year", "month", "quantity")
    )
    g = rows.groupBy("province", "year", "month").agg(F.sum("quantity").cast("bigint").alias("quantity"))
    # At most one row per month in each province and year.
    total = F.sum("quantity").over(Window.partitionBy("province", "year"))
    return g.withColumn("share", F.try_divide(F.col("quantity").cast("double"), total.cast("double")))


def vehicle_type_sales(detailed: DataFrame) -> DataFrame:
    """``(model, ownership, vehicle_type, n, share)``: complete registrations
    (rows, not quantity) and their share of all.  Needs registrations parsed
    with ``details``."""
    rows = distinct_lines(
        detailed.where(_complete()).select("file_name", "offset", "model", "ownership", "vehicle_type")
    )
    return share_of_total(rows, ["model", "ownership", "vehicle_type"])


def brand_market_share(detailed: DataFrame) -> DataFrame:
    """``(year, month, brand, quantity, share, previous_quantity)``: every brand's
    quantity, its share of the month and its quantity in the calendar month before.

    ``previous_quantity`` is 0 if only other brands have registrations in that
    month and NULL if there are none at all; the share of a month whose sum is
    0 is NULL.  Needs registrations parsed with ``details``; rows without an
    integer year and quantity and a month from 1 to 12 are left out.
    """
    rows = distinct_lines(
        detailed.where("year IS NOT NULL AND month BETWEEN 1 AND 12 AND quantity IS NOT NULL")
        .select("file_name", "offset", "year", "month", "brand", "quantity")
    )
    number = F.col("year").cast("bigint") * 12 + F.col("month")
    sold = keep(rows.groupBy("year", "month", "brand").agg(F.sum("quantity").alias("quantity")).withColumn("number", number),
                "brand-quantities")
    months = sold.groupBy("number").agg(F.sum("quantity").alias("total"))
    before = sold.select((F.col("number") + 1).alias("number"), "brand", F.col("quantity").alias("sold_before"))
    month_before = months.select((F.col("number") + 1).alias("number"), F.lit(0).alias("none_sold"))
    joined = sold.join(months, "number").join(month_before, "number", "left").join(before, ["number", "brand"], "left")
    return joined.select(
        "year", "month", "brand", "quantity", F.try_divide(F.col("quantity").cast("double"), F.col("total").cast("double")).alias("share"),
        F.coalesce("sold_before", "none_sold").cast("bigint").alias("previous_quantity"),
    )


def brand_buyer_profile(parsed: DataFrame) -> DataFrame:
    """``(brand, buyers, median_age, female_share, top_model, top_model_buyers)``
    over complete registrations with a male or female buyer.

    Each row is one buyer.  The age is the year of registration less the year
    of birth; buyers without both are left out of the median.  Of models bought
    equally often the smallest name is the top one.  ``parsed`` needs the
    ``details`` columns.  Buyers are first counted by model, gender and age, so
    a brand that sells most of all costs no more than its combinations.
    """
    rows = distinct_lines(
        parsed.where(_complete() & F.col("gender").isin(MALE, FEMALE))
        .select("file_name", "offset", "brand", "model", "gender", (F.col("year") - F.col("birth_year")).alias("age"))
    )
    counts = keep(rows.groupBy("brand", "model", "gender", "age").agg(F.count(F.lit(1)).alias("n")), "buyers")
    profile = counts.groupBy("brand").agg(
        F.sum("n").alias("buyers"),
        F.percentile("age", F.lit(0.5), F.col("n")).alias("median_age"),
        F.sum(F.when(F.col("gender") == FEMALE, F.col("n")).otherwise(0)).alias("women"),
    )
    models = counts.groupBy("brand", "model").agg(F.sum("n").alias("n"))
    top = models.groupBy("brand").agg(F.min(F.struct((-F.col("n")).alias("order"), "model")).alias("top"))
    return profile.join(top, "brand").select(
        "brand", "buyers", "median_age", (F.col("women") / F.col("buyers")).alias("female_share"),
        F.col("top.model").alias("top_model"), (-F.col("top.order")).alias("top_model_buyers"),
    )
