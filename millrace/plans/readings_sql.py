"""DuckDB statements of the weather, search, text and data-quality jobs."""

from millrace.plans.stations_sql import PARSED_STATIONS
from millrace.plans.web_sql import ACCESS_LOG_PARSE

PARSED_WEATHER = r"""
w_lines AS (SELECT DISTINCT file_name, "offset", line FROM weather_readings),
w_split AS (
  SELECT file_name, "offset",
         CASE WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM w_lines),
w_staged AS (
  SELECT file_name, "offset", len(f) AS n,
         CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(f[1], '%Y-%m-%d %H:%M:%S') END AS ts0,
         CASE WHEN contains(f[2], 'c') AND regexp_full_match(regexp_extract(f[2], '^(.*)c', 1), '-?[0-9]+')
              THEN TRY_CAST(regexp_extract(f[2], '^(.*)c', 1) AS INTEGER) END AS deg
  FROM w_split),
weather AS (
  SELECT file_name, "offset",
         CASE WHEN n >= 2 AND ts0 IS NOT NULL AND deg IS NOT NULL THEN ts0 END AS ts,
         CASE WHEN n >= 2 AND ts0 IS NOT NULL AND deg IS NOT NULL THEN deg END AS degree,
         CASE WHEN n < 2 THEN 'bad_line' WHEN ts0 IS NULL THEN 'bad_time' WHEN deg IS NULL THEN 'bad_degree' END
           AS reject_reason
  FROM w_staged)
"""

PARSED_SEARCHES = r"""
s_lines AS (SELECT DISTINCT file_name, "offset", line FROM search_log),
s_split AS (
  SELECT file_name, "offset",
         CASE WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM s_lines),
s_tagged AS (
  SELECT file_name, "offset", f,
         CASE WHEN len(f) <> 6 THEN 'bad_line'
              WHEN regexp_full_match(f[2], '[\x00-\x20]*') THEN 'blank_uid' END AS reject_reason
  FROM s_split),
searches AS (
  SELECT file_name, "offset",
         CASE WHEN reject_reason IS NULL AND regexp_full_match(f[1], '[0-9]{14}')
              THEN try_strptime(f[1], '%Y%m%d%H%M%S') END AS ts,
         CASE WHEN reject_reason IS NULL THEN f[2] END AS uid,
         CASE WHEN reject_reason IS NULL THEN f[3] END AS query,
         CASE WHEN reject_reason IS NULL AND regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END
           AS result_rank,
         CASE WHEN reject_reason IS NULL AND regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END
           AS click_order,
         CASE WHEN reject_reason IS NULL THEN f[6] END AS url,
         reject_reason
  FROM s_tagged),
per_user AS (SELECT uid, count(*)::BIGINT AS searches FROM searches WHERE reject_reason IS NULL GROUP BY uid)
"""

PARSE_WEATHER_READINGS_SQL = "WITH " + PARSED_WEATHER + "SELECT * FROM weather"

MONTHLY_TOP_TEMPERATURES_JOB_SQL = "WITH " + PARSED_WEATHER + """
, ranked AS (
  SELECT year(ts)::INTEGER AS year, month(ts)::INTEGER AS month, day(ts)::INTEGER AS day, degree,
         (row_number() OVER (PARTITION BY year(ts), month(ts) ORDER BY degree DESC, ts))::INTEGER AS rank
  FROM weather WHERE reject_reason IS NULL)
SELECT * FROM ranked WHERE rank <= 2"""

YEARLY_HOTTEST_READING_SQL = "WITH " + PARSED_WEATHER + """
, ranked AS (
  SELECT year(ts)::INTEGER AS year, month(ts)::INTEGER AS month, day(ts)::INTEGER AS day, degree,
         row_number() OVER (PARTITION BY year(ts) ORDER BY degree DESC, ts) AS r
  FROM weather WHERE reject_reason IS NULL)
SELECT year, month, day, degree FROM ranked WHERE r = 1"""

PARSE_SEARCH_LOG_SQL = "WITH " + PARSED_SEARCHES + "SELECT * FROM searches"

SEARCHES_PER_USER_JOB_SQL = "WITH " + PARSED_SEARCHES + "SELECT * FROM per_user"

SEARCHES_PER_DAY_SQL = "WITH " + PARSED_SEARCHES + """
SELECT CAST(ts AS DATE) AS day, count(*)::BIGINT AS searches, count(DISTINCT uid)::BIGINT AS users
FROM searches WHERE reject_reason IS NULL AND ts IS NOT NULL GROUP BY CAST(ts AS DATE)"""

TOP_SEARCHERS_SQL = "WITH " + PARSED_SEARCHES + """
, ranked AS (
  SELECT uid, searches, (row_number() OVER (ORDER BY searches DESC, uid))::INTEGER AS rank FROM per_user)
SELECT * FROM ranked WHERE rank <= 10"""

WORD_COUNT_JOB_SQL = r"""
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY word"""

INGEST_REJECT_COUNTS_SQL = (
    "WITH " + ACCESS_LOG_PARSE + "," + PARSED_WEATHER + "," + PARSED_SEARCHES + ","
    + PARSED_STATIONS.replace("lines AS", "st_lines AS").replace("FROM lines", "FROM st_lines")
    .replace("split AS", "st_split AS").replace("FROM split", "FROM st_split")
    .replace("fields AS", "st_fields AS").replace("FROM fields", "FROM st_fields")
    .replace("parsed AS", "st_parsed AS")
    + r""",
st_tagged AS (
  SELECT CASE WHEN n_fields < 5 THEN 'bad_line'
              WHEN NOT starts_with(time_text, '2023-03-14') THEN 'out_of_time'
              WHEN ts IS NULL THEN 'bad_time'
              WHEN hour(ts) >= 24 THEN 'out_of_time' END AS reject_reason
  FROM st_parsed)
SELECT 'access_log' AS dataset, reject_reason, count(*)::BIGINT AS n FROM tagged
  WHERE reject_reason IS NOT NULL GROUP BY reject_reason
UNION ALL
SELECT 'search_log', reject_reason, count(*)::BIGINT FROM searches WHERE reject_reason IS NOT NULL GROUP BY reject_reason
UNION ALL
SELECT 'weather_readings', reject_reason, count(*)::BIGINT FROM weather WHERE reject_reason IS NOT NULL
  GROUP BY reject_reason
UNION ALL
SELECT 'station_log', reject_reason, count(*)::BIGINT FROM st_tagged WHERE reject_reason IS NOT NULL
  GROUP BY reject_reason"""
)

MONTHLY_TEMPERATURE_NORMALS_JOB_SQL = "WITH " + PARSED_WEATHER + """
, r AS (SELECT year(ts)::INTEGER AS year, month(ts)::INTEGER AS month, degree FROM weather WHERE reject_reason IS NULL)
SELECT year, month, count(*)::BIGINT AS readings, avg(degree) AS mean_degree,
       (SELECT avg(n.degree) FROM r n WHERE n.month = r.month AND n.year BETWEEN 1991 AND 2020) AS normal_degree
FROM r GROUP BY year, month"""

QUERY_CLICKS_JOB_SQL = "WITH " + PARSED_SEARCHES + """
, ok AS (SELECT * FROM searches WHERE reject_reason IS NULL),
urls AS (
  SELECT query, url, count(*)::BIGINT AS n, row_number() OVER (PARTITION BY query ORDER BY count(*) DESC, url) AS place
  FROM ok GROUP BY query, url)
SELECT query, count(*)::BIGINT AS searches, count(DISTINCT uid)::BIGINT AS users, avg(result_rank) AS mean_rank,
       (SELECT url FROM urls u WHERE u.query = ok.query AND place = 1) AS top_url,
       (SELECT n FROM urls u WHERE u.query = ok.query AND place = 1) AS top_url_searches
FROM ok GROUP BY query"""

TRENDING_QUERIES_JOB_SQL = "WITH " + PARSED_SEARCHES + """
, u AS (
  SELECT CAST(ts AS DATE) AS day, query, count(DISTINCT uid)::BIGINT AS users
  FROM searches WHERE reject_reason IS NULL AND ts IS NOT NULL GROUP BY ALL),
g AS (
  SELECT u.day, u.query, u.users, coalesce(p.users, 0)::BIGINT AS previous_users
  FROM u LEFT JOIN u p ON p.query = u.query AND p.day = u.day - 1
  WHERE u.day - 1 IN (SELECT day FROM u))
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY users - previous_users DESC, query))::INTEGER AS rank,
       query, users, previous_users
FROM g WHERE users > previous_users
QUALIFY rank <= 10"""

TEMPERATURE_TREND_JOB_SQL = "WITH " + PARSED_WEATHER + """
, m AS (
  SELECT year(ts)::INTEGER AS year, month(ts)::INTEGER AS month, avg(degree) AS mean_degree
  FROM weather WHERE reject_reason IS NULL GROUP BY ALL)
SELECT month, count(*)::BIGINT AS years,
       CASE WHEN count(*) > 1 THEN 10 * regr_slope(mean_degree, year) END AS degrees_per_decade
FROM m GROUP BY month"""

WORD_INDEX_JOB_SQL = r"""
WITH counts AS (
  SELECT word, file_name, count(*)::BIGINT AS n
  FROM (SELECT file_name, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)
  GROUP BY word, file_name)
SELECT word, file_name, n,
       n * ln((SELECT count(*) FROM (SELECT DISTINCT file_name FROM text_lines))::DOUBLE
              / count(*) OVER (PARTITION BY word)) AS score
FROM counts"""
