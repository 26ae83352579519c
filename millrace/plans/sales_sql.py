"""DuckDB statements of the vehicle registration jobs (table
``vehicle_registrations``)."""

PARSED_REGISTRATIONS = r"""
lines AS (SELECT DISTINCT file_name, "offset", line FROM vehicle_registrations),
stripped AS (
  SELECT file_name, "offset",
         rtrim(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ',') AS s FROM lines),
split AS (
  SELECT file_name, "offset", CASE WHEN s = '' THEN []::VARCHAR[] ELSE string_split(s, ',') END AS f
  FROM stripped),
parsed AS (
  SELECT file_name, "offset", len(f)::INTEGER AS n_fields,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS month,
         f[3] AS city, f[4] AS county, f[6] AS model, f[10] AS ownership, f[11] AS usage,
         CASE WHEN regexp_full_match(f[12], '[+-]?[0-9]+') THEN TRY_CAST(f[12] AS BIGINT) END AS quantity,
         f[39] AS gender, f[1] AS province,
         CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS year,
         f[8] AS brand, f[9] AS vehicle_type,
         CASE WHEN regexp_full_match(f[38], '[+-]?[0-9]+') THEN TRY_CAST(f[38] AS INTEGER) END AS birth_year
  FROM split),
county AS (
  SELECT city, county, sum(quantity)::BIGINT AS quantity FROM parsed
  WHERE n_fields = 39 AND month = 4 AND quantity IS NOT NULL GROUP BY city, county)
"""


def with_registrations(body: str) -> str:
    return "WITH " + PARSED_REGISTRATIONS + body


PARSE_VEHICLE_REGISTRATIONS_SQL = with_registrations(
    "SELECT * EXCLUDE (province, year, brand, vehicle_type, birth_year) FROM parsed"
)

VEHICLE_USE_SHARE_JOB_SQL = with_registrations(
    """, classed AS (
      SELECT CASE WHEN usage = '非营运' THEN 'passenger' ELSE 'commercial' END AS vehicle_class
      FROM parsed WHERE n_fields >= 11)
    SELECT vehicle_class, count(*)::BIGINT AS n, count(*)::DOUBLE / (SELECT count(*) FROM classed) AS share
    FROM classed GROUP BY vehicle_class"""
)

MONTHLY_SALES_SHARE_JOB_SQL = with_registrations(
    """, rows AS (SELECT month, quantity FROM parsed WHERE month IS NOT NULL AND quantity IS NOT NULL)
    SELECT month, sum(quantity)::BIGINT AS quantity,
           sum(quantity)::DOUBLE / (SELECT sum(quantity) FROM rows) AS share
    FROM rows GROUP BY month"""
)

COUNTY_SALES_JOB_SQL = with_registrations("SELECT * FROM county")

CITY_SALES_JOB_SQL = with_registrations(
    "SELECT city, sum(quantity)::BIGINT AS quantity FROM county GROUP BY city"
)

REPORT_ROUND_TRIP_SQL = COUNTY_SALES_JOB_SQL

CITY_COUNTY_ROLLUP_SQL = with_registrations(
    """SELECT 'county' AS level, city, county, quantity FROM county
    UNION ALL
    SELECT 'city' AS level, city, NULL AS county, sum(quantity)::BIGINT AS quantity FROM county GROUP BY city"""
)

COUNTY_SALES_ALL_ROWS_SQL = with_registrations(
    """SELECT city, county, sum(quantity)::BIGINT AS quantity FROM parsed
    WHERE month = 4 AND city IS NOT NULL AND county IS NOT NULL GROUP BY city, county"""
)

COUNTY_SALES_SHARE_SQL = with_registrations(
    """SELECT city, county, quantity,
           CASE WHEN sum(quantity) OVER (PARTITION BY city) <> 0
                THEN quantity::DOUBLE / sum(quantity) OVER (PARTITION BY city) END AS city_share,
           CASE WHEN (SELECT sum(quantity) FROM county) <> 0
                THEN quantity::DOUBLE / (SELECT sum(quantity) FROM county) END AS total_share
    FROM county"""
)

MONTHLY_COUNTY_SALES_SQL = with_registrations(
    """SELECT month, city, county, sum(quantity)::BIGINT AS quantity FROM parsed
    WHERE n_fields = 39 AND month IS NOT NULL AND quantity IS NOT NULL GROUP BY month, city, county"""
)

BUYER_GENDER_SHARE_JOB_SQL = with_registrations(
    """, rows AS (SELECT gender FROM parsed WHERE n_fields = 39 AND gender IN ('男性', '女性'))
    SELECT gender, count(*)::BIGINT AS n, count(*)::DOUBLE / (SELECT count(*) FROM rows) AS share
    FROM rows GROUP BY gender"""
)

MODEL_OWNERSHIP_COUNTS_JOB_SQL = with_registrations(
    "SELECT model, ownership, count(*)::BIGINT AS n FROM parsed WHERE n_fields = 39 GROUP BY model, ownership"
)

MODEL_OWNERSHIP_SHARE_SQL = with_registrations(
    """, c AS (SELECT model, ownership, count(*)::BIGINT AS n FROM parsed WHERE n_fields = 39
               GROUP BY model, ownership)
    SELECT model, ownership, n, n::DOUBLE / (SELECT sum(n) FROM c) AS share FROM c"""
)

PROVINCE_MONTHLY_SALES_JOB_SQL = with_registrations(
    """, g AS (SELECT province, year, month, sum(quantity)::BIGINT AS quantity FROM parsed
               WHERE year IS NOT NULL AND month IS NOT NULL AND quantity IS NOT NULL GROUP BY ALL)
    SELECT *, quantity::DOUBLE / nullif(sum(quantity) OVER (PARTITION BY province, year), 0) AS share FROM g"""
)

VEHICLE_TYPE_SALES_JOB_SQL = with_registrations(
    """, c AS (SELECT model, ownership, vehicle_type, count(*)::BIGINT AS n FROM parsed WHERE n_fields = 39 GROUP BY ALL)
    SELECT *, n::DOUBLE / (SELECT sum(n) FROM c) AS share FROM c"""
)

BRAND_MARKET_SHARE_JOB_SQL = with_registrations(
    """, g AS (SELECT year, month, brand, sum(quantity)::BIGINT AS quantity FROM parsed
               WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 AND quantity IS NOT NULL GROUP BY ALL),
    n AS (SELECT *, year::BIGINT * 12 + month AS number FROM g)
    SELECT year, month, brand, quantity,
           quantity::DOUBLE / nullif((SELECT sum(quantity) FROM n m WHERE m.number = n.number), 0) AS share,
           CASE WHEN EXISTS (SELECT 1 FROM n m WHERE m.number = n.number - 1)
                THEN coalesce((SELECT m.quantity FROM n m WHERE m.number = n.number - 1 AND m.brand = n.brand), 0) END
             AS previous_quantity
    FROM n"""
)

BRAND_BUYER_PROFILE_JOB_SQL = with_registrations(
    """, buyers AS (SELECT brand, model, gender, year - birth_year AS age FROM parsed
                    WHERE n_fields = 39 AND gender IN ('男性', '女性')),
    ranked AS (SELECT brand, model, count(*)::BIGINT AS n,
                      row_number() OVER (PARTITION BY brand ORDER BY count(*) DESC, model) AS place
               FROM buyers GROUP BY brand, model)
    SELECT b.brand, count(*)::BIGINT AS buyers, median(age)::DOUBLE AS median_age,
           count(*) FILTER (gender = '女性')::DOUBLE / count(*) AS female_share,
           any_value(r.model) AS top_model, any_value(r.n) AS top_model_buyers
    FROM buyers b JOIN ranked r ON b.brand = r.brand AND r.place = 1 GROUP BY b.brand"""
)
