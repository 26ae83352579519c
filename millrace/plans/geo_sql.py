"""DuckDB statements of the geolocation jobs (tables ``access_log`` and
``ip_ranges``), for checking the Spark range lookup."""

from millrace.plans.web_sql import with_access_log

# Valid requests with their IPv4 number and matching range, unknown when none.
_LOCATED = r"""
, octets AS (
  SELECT *,
         CASE WHEN regexp_full_match(remote_addr, '[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+') THEN
           [TRY_CAST(split_part(remote_addr, '.', 1) AS BIGINT), TRY_CAST(split_part(remote_addr, '.', 2) AS BIGINT),
            TRY_CAST(split_part(remote_addr, '.', 3) AS BIGINT), TRY_CAST(split_part(remote_addr, '.', 4) AS BIGINT)]
         END AS o
  FROM valid),
numbered AS (
  SELECT * EXCLUDE (o),
         CASE WHEN o[1] <= 255 AND o[2] <= 255 AND o[3] <= 255 AND o[4] <= 255
              THEN o[1] * 16777216 + o[2] * 65536 + o[3] * 256 + o[4] END AS ip_number
  FROM octets),
located AS (
  SELECT n.*, coalesce(r.country, '未知国家') AS country, coalesce(r.area, '未知地区') AS area,
         trim(coalesce(r.country, '未知国家') || ' ' || coalesce(r.area, '未知地区'), ' ') AS address
  FROM numbered n LEFT JOIN ip_ranges r
    ON ({point}) BETWEEN r.start_ip AND r.end_ip),
loc AS (SELECT *, split_part(address, ' ', 1) AS location FROM located)
"""


def with_locations(body: str, prefix_bits: int = 32) -> str:
    """Valid requests geolocated into ``loc``, then ``body``."""
    drop = 32 - prefix_bits
    point = "n.ip_number" if drop == 0 else f"(n.ip_number >> {drop}) << {drop}"
    return with_access_log(_LOCATED.format(point=point) + body)


GEOLOCATED_REQUESTS_SQL = with_locations(
    "SELECT file_name, \"offset\", remote_addr, ip_number, country, area, address FROM loc"
)

LOCATION_SHARE_JOB_SQL = with_locations(
    """SELECT location, count(*)::BIGINT AS n, count(*)::DOUBLE / (SELECT count(*) FROM loc) AS share
    FROM loc GROUP BY location"""
)

LOCATION_SHARE_PREFIX24_SQL = with_locations(
    """SELECT location, count(*)::BIGINT AS n, count(*)::DOUBLE / (SELECT count(*) FROM loc) AS share
    FROM loc GROUP BY location""",
    prefix_bits=24,
)

CRAWLER_TRAFFIC_BY_LOCATION_SQL = with_locations(
    """SELECT location, count(*) FILTER (WHERE is_crawler)::BIGINT AS crawler_requests,
           count(*) FILTER (WHERE NOT is_crawler)::BIGINT AS other_requests,
           (count(*) FILTER (WHERE is_crawler))::DOUBLE / count(*) AS crawler_share
    FROM loc GROUP BY location"""
)

LOCATION_DAILY_VISITORS_SQL = with_locations(
    """SELECT day, location, count(DISTINCT remote_addr)::BIGINT AS visitors, count(*)::BIGINT AS views
    FROM loc GROUP BY day, location"""
)

NEW_VISITORS_BY_LOCATION_SQL = with_locations(
    """SELECT l.location, count(DISTINCT l.remote_addr)::BIGINT AS visitors,
           count(DISTINCT l.remote_addr) FILTER (WHERE h.first_day >= l.day)::BIGINT AS new_visitors,
           (count(DISTINCT l.remote_addr) FILTER (WHERE h.first_day >= l.day))::DOUBLE
             / count(DISTINCT l.remote_addr) AS new_ratio
    FROM loc l JOIN history h USING (remote_addr) WHERE l.day = DATE '2023-03-19'
    GROUP BY l.location"""
)

IP_RANGES_BY_PLACE_SQL = """
SELECT start_ip, end_ip,
       concat_ws('.', start_ip >> 24, (start_ip >> 16) & 255, (start_ip >> 8) & 255, start_ip & 255) AS start,
       concat_ws('.', end_ip >> 24, (end_ip >> 16) & 255, (end_ip >> 8) & 255, end_ip & 255) AS "end",
       country, area
FROM ip_ranges WHERE contains(country, '省') OR contains(area, '省')
"""
