"""DuckDB statements of the station record jobs (table ``station_log``).

The dwell statements follow the rules literally (keep one record per
subscriber and second, then measure gaps between kept records), a
different route from the single window the Spark job uses.
"""

_TS_SHAPE = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

PARSED_STATIONS = r"""
lines AS (SELECT DISTINCT file_name, "offset", line FROM station_log),
split AS (
  SELECT file_name, "offset",
         CASE WHEN starts_with(file_name, 'POS') THEN 'POS' WHEN starts_with(file_name, 'NET') THEN 'NET' END
           AS source,
         CASE WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, chr(9)), chr(9)) END
           AS f
  FROM lines),
fields AS (
  SELECT file_name, "offset", source, f[1] AS imsi, f[2] AS phone,
         CASE WHEN source = 'POS' THEN f[4] ELSE f[3] END AS station,
         CASE WHEN source = 'POS' THEN f[5] ELSE f[4] END AS time_text,
         CASE WHEN source = 'NET' THEN f[5] END AS url, len(f)::INTEGER AS n_fields
  FROM split),
parsed AS (
  SELECT file_name, "offset", source, imsi, phone, station, time_text,
         CASE WHEN regexp_full_match(time_text, '""" + _TS_SHAPE + r"""')
              THEN try_strptime(time_text, '%Y-%m-%d %H:%M:%S') END AS ts,
         url, n_fields
  FROM fields)
"""

_TAGS = r"""
, tagged AS (
  SELECT *,
         CASE WHEN n_fields < 5 THEN 'bad_line'
              WHEN {day_check} THEN 'out_of_time'
              WHEN ts IS NULL THEN 'bad_time'
              WHEN hour(ts) >= 24 THEN 'out_of_time' END AS reject_reason
  FROM parsed),
slotted AS (
  SELECT *, CAST(ts AS DATE) AS day,
         CASE WHEN hour(ts) < 7 THEN '00-07' WHEN hour(ts) < 17 THEN '07-17' ELSE '17-24' END AS slot,
         CASE WHEN hour(ts) < 7 THEN 0 WHEN hour(ts) < 17 THEN 7 ELSE 17 END AS slot_start,
         CASE WHEN hour(ts) < 7 THEN 7 WHEN hour(ts) < 17 THEN 17 ELSE 24 END AS slot_end
  FROM tagged),
accepted AS (SELECT * FROM slotted WHERE reject_reason IS NULL)
"""

_DWELL = r"""
, kept AS (
  SELECT day, imsi, slot, any_value(slot_end) AS slot_end, ts, max([source, station])[2] AS station
  FROM accepted GROUP BY day, imsi, slot, ts),
gaps AS (
  SELECT day, imsi, slot, station,
         coalesce(lead(epoch(ts)) OVER (PARTITION BY day, imsi, slot ORDER BY ts),
                  epoch(CAST(day AS TIMESTAMP)) + slot_end * 3600) - epoch(ts) AS gap
  FROM kept),
dwell AS (
  SELECT day, imsi, slot, station, sum(gap)::BIGINT AS seconds, sum(gap)::DOUBLE / 60 AS minutes
  FROM gaps WHERE gap BETWEEN 1 AND 3600 GROUP BY day, imsi, slot, station)
"""


def with_stations(body: str, day: str | None = "2023-03-14", dwell: bool = False) -> str:
    """Parsed and tagged station records (``accepted``) for one day, or for
    every day when ``day`` is None, then ``body``."""
    check = "FALSE" if day is None else f"NOT starts_with(time_text, '{day}')"
    return "WITH " + PARSED_STATIONS + _TAGS.format(day_check=check) + (_DWELL if dwell else "") + body


PARSE_STATION_RECORDS_SQL = "WITH " + PARSED_STATIONS + "SELECT * FROM parsed"

STATION_REJECT_TAGS_SQL = with_stations(
    """SELECT file_name, "offset", source, imsi, phone, station, ts,
           CASE WHEN reject_reason IS NULL THEN slot END AS slot,
           CASE WHEN reject_reason IS NULL THEN slot_start END AS slot_start,
           CASE WHEN reject_reason IS NULL THEN slot_end END AS slot_end, reject_reason
    FROM slotted"""
)

STATION_REJECT_COUNTS_SQL = with_stations(
    "SELECT reject_reason, count(*)::BIGINT AS n FROM slotted WHERE reject_reason IS NOT NULL GROUP BY reject_reason"
)

TIME_SLOT_ASSIGNMENT_SQL = "WITH " + PARSED_STATIONS + """
SELECT file_name, "offset", imsi, ts,
       CASE WHEN hour(ts) < 7 THEN '00-07' WHEN hour(ts) < 9 THEN '07-09'
            WHEN hour(ts) < 17 THEN '09-17' ELSE '17-24' END AS slot,
       CASE WHEN hour(ts) < 7 THEN 0 WHEN hour(ts) < 9 THEN 7 WHEN hour(ts) < 17 THEN 9 ELSE 17 END AS slot_start,
       CASE WHEN hour(ts) < 7 THEN 7 WHEN hour(ts) < 9 THEN 9 WHEN hour(ts) < 17 THEN 17 ELSE 24 END AS slot_end
FROM parsed WHERE ts IS NOT NULL"""

STATION_SLOT_USERS_JOB_SQL = with_stations(
    "SELECT station, slot, count(DISTINCT imsi)::BIGINT AS users FROM accepted GROUP BY station, slot"
)

STATION_SLOT_USERS_ALL_DAYS_SQL = with_stations(
    "SELECT day, station, slot, count(DISTINCT imsi)::BIGINT AS users FROM accepted GROUP BY day, station, slot",
    day=None,
)

NETWORK_TOTALS_JOB_SQL = with_stations(
    "SELECT count(DISTINCT station)::BIGINT AS stations, count(DISTINCT phone)::BIGINT AS phones FROM accepted"
)

NETWORK_TOTALS_BY_DAY_SQL = with_stations(
    """SELECT day, count(DISTINCT station)::BIGINT AS stations, count(DISTINCT phone)::BIGINT AS phones
    FROM accepted GROUP BY day""",
    day=None,
)

CUMULATIVE_STATION_SLOT_USERS_SQL = with_stations(
    """, pairs AS (SELECT DISTINCT station, slot FROM accepted)
    SELECT p.station, p.slot,
           (SELECT count(DISTINCT a.imsi) FROM accepted a
            WHERE a.station < p.station OR (a.station = p.station AND a.slot <= p.slot))::BIGINT
             AS cumulative_users
    FROM pairs p"""
)

DEDUPLICATED_POSITIONS_SQL = with_stations(
    """SELECT imsi, ts, max([source, station])[1] AS source, max([source, station])[2] AS station
    FROM accepted GROUP BY imsi, ts"""
)

MULTI_SIM_PHONES_JOB_SQL = "WITH " + PARSED_STATIONS + """
SELECT phone, list_sort(list(DISTINCT imsi)) AS imsis, count(*)::BIGINT AS n_records
FROM parsed WHERE n_fields >= 2 GROUP BY phone HAVING count(DISTINCT imsi) >= 2"""

FREQUENT_SITES_JOB_SQL = "WITH " + PARSED_STATIONS + """
SELECT imsi, url, count(*)::BIGINT AS visits
FROM parsed WHERE source = 'NET' AND n_fields = 5 GROUP BY imsi, url HAVING count(*) >= 5"""

STATION_DWELL_TIME_JOB_SQL = with_stations(
    "SELECT imsi, slot, station, seconds, minutes FROM dwell", dwell=True
)

DWELL_TIME_ALL_DAYS_SQL = with_stations(
    "SELECT day, imsi, slot, station, seconds, minutes FROM dwell", day=None, dwell=True
)

TOP_DWELL_STATIONS_JOB_SQL = with_stations(
    """, ranked AS (
      SELECT imsi, slot, station, seconds, minutes,
             (row_number() OVER (PARTITION BY imsi, slot ORDER BY seconds DESC, station))::INTEGER AS rank
      FROM dwell)
    SELECT * FROM ranked WHERE rank <= 3""",
    dwell=True,
)

TOP_DWELL_STATIONS_ALL_DAYS_SQL = with_stations(
    """, ranked AS (
      SELECT day, imsi, slot, station, seconds, minutes,
             (row_number() OVER (PARTITION BY day, imsi, slot ORDER BY seconds DESC, station))::INTEGER AS rank
      FROM dwell)
    SELECT * FROM ranked WHERE rank <= 3""",
    day=None,
    dwell=True,
)

STATION_HANDOVERS_SQL = with_stations(
    """, kept AS (
      SELECT day, imsi, slot, ts, max([source, station])[2] AS station FROM accepted GROUP BY day, imsi, slot, ts),
    moves AS (
      SELECT day, station AS from_station,
             lead(station) OVER (PARTITION BY day, imsi, slot ORDER BY ts) AS to_station,
             epoch(lead(ts) OVER (PARTITION BY day, imsi, slot ORDER BY ts)) - epoch(ts) AS gap
      FROM kept)
    SELECT day, from_station, to_station, count(*)::BIGINT AS handovers FROM moves
    WHERE to_station IS NOT NULL AND from_station <> to_station AND gap BETWEEN 1 AND 3600
    GROUP BY day, from_station, to_station""",
    day=None,
)

STATION_PEAK_LOAD_JOB_SQL = with_stations(
    """, stays AS (
      SELECT k.day, k.station, epoch(k.ts)::BIGINT AS arrived,
             lead(epoch(k.ts), 1, epoch(CAST(k.day AS TIMESTAMP)) + k.slot_end * 3600)
               OVER (PARTITION BY k.day, k.imsi, k.slot ORDER BY k.ts)::BIGINT AS left_at
      FROM kept k),
    valid_stays AS (SELECT * FROM stays WHERE left_at - arrived BETWEEN 1 AND 3600),
    load AS (
      SELECT a.day, a.station, a.arrived, count(*)::BIGINT AS users
      FROM (SELECT DISTINCT day, station, arrived FROM valid_stays) a
      JOIN valid_stays s ON s.day = a.day AND s.station = a.station AND s.arrived <= a.arrived AND s.left_at > a.arrived
      GROUP BY ALL)
    SELECT day, station, users AS peak_users, make_timestamp(arrived * 1000000) AS peak_at
    FROM load QUALIFY row_number() OVER (PARTITION BY day, station ORDER BY users DESC, arrived) = 1""",
    day=None, dwell=True,
)

HOME_WORK_FLOWS_JOB_SQL = with_stations(
    """, s AS (SELECT imsi, slot, station, sum(seconds) AS n FROM dwell GROUP BY ALL),
    best AS (
      SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY imsi, slot ORDER BY n DESC, station) = 1)
    SELECT h.station AS home_station, w.station AS work_station, count(*)::BIGINT AS subscribers
    FROM best h JOIN best w ON h.imsi = w.imsi AND h.slot = '00-07' AND w.slot = '07-17' GROUP BY ALL""",
    day=None, dwell=True,
)

STATION_SILENCES_JOB_SQL = "WITH " + PARSED_STATIONS + """
, kept AS (SELECT station, ts, file_name, "offset" FROM parsed WHERE n_fields >= 5 AND ts IS NOT NULL),
pauses AS (
  SELECT station, ts, coalesce(lead(ts) OVER (PARTITION BY station ORDER BY ts, file_name, "offset"),
                               (SELECT max(ts) FROM kept)) AS until
  FROM kept),
timed AS (SELECT *, (epoch(until) - epoch(ts))::BIGINT AS pause FROM pauses),
ranked AS (SELECT *, row_number() OVER (PARTITION BY station ORDER BY pause DESC, ts) AS place FROM timed)
SELECT station, count(*)::BIGINT AS records, median(pause)::DOUBLE AS median_pause, max(pause) AS longest_pause,
       max(ts) FILTER (place = 1) AS silent_from, max(until) FILTER (place = 1) AS silent_until
FROM ranked GROUP BY station"""

SITE_AUDIENCE_OVERLAP_JOB_SQL = "WITH " + PARSED_STATIONS + """
, visits AS (
  SELECT DISTINCT imsi, translate(string_split(url, '/')[1], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS site
  FROM parsed WHERE source = 'NET' AND n_fields = 5),
users AS (SELECT site, count(*)::BIGINT AS n FROM visits GROUP BY site),
common AS (
  SELECT a.site AS site_a, b.site AS site_b, count(*)::BIGINT AS n
  FROM visits a JOIN visits b ON a.imsi = b.imsi AND a.site < b.site GROUP BY a.site, b.site)
SELECT site_a, site_b, c.n AS common_users, a.n AS users_a, b.n AS users_b, c.n::DOUBLE / (a.n + b.n - c.n) AS similarity
FROM common c JOIN users a ON a.site = site_a JOIN users b ON b.site = site_b"""
