"""DuckDB statements of the web traffic jobs, over the raw tables.

They restate each job in plain SQL, parsing included, so tests can check
the Spark plans against an independent engine.  Tables are read under their
own names (``access_log``, ``tracked_pages``).
"""

# Parsed access-log lines, one per (file_name, offset), and the valid requests.
ACCESS_LOG_PARSE = r"""
lines AS (SELECT DISTINCT file_name, "offset", line FROM access_log),
tok AS (
  SELECT file_name, "offset", line,
         CASE WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS t
  FROM lines),
staged AS (
  SELECT file_name, "offset", line, t, len(t) AS n,
         CASE WHEN regexp_full_match(t[9], '[+-]?[0-9]+') THEN TRY_CAST(t[9] AS INTEGER) END AS st,
         CASE WHEN regexp_full_match(substr(t[4], 2),
                    '[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(substr(t[4], 2), '%d/%b/%Y:%H:%M:%S') END AS ts0
  FROM tok),
tagged AS (
  SELECT *, CASE WHEN n < 12 THEN 'bad_line' WHEN st IS NULL THEN 'bad_status'
                 WHEN ts0 IS NULL THEN 'bad_time' END AS reject_reason
  FROM staged),
parsed AS (
  SELECT file_name, "offset",
         CASE WHEN reject_reason IS NULL THEN t[1] END AS remote_addr,
         CASE WHEN reject_reason IS NULL THEN t[2] END AS remote_user,
         CASE WHEN reject_reason IS NULL THEN ts0 END AS ts,
         CASE WHEN reject_reason IS NULL THEN t[7] END AS request,
         CASE WHEN reject_reason IS NULL THEN st END AS status,
         CASE WHEN reject_reason IS NULL AND regexp_full_match(t[10], '[+-]?[0-9]+')
              THEN TRY_CAST(t[10] AS BIGINT) END AS body_bytes_sent,
         CASE WHEN reject_reason IS NULL THEN t[11] END AS referer,
         CASE WHEN reject_reason IS NULL THEN string_split(rtrim(line, '"'), '"')[-1] END AS user_agent,
         reject_reason
  FROM tagged),
valid AS (
  SELECT file_name, "offset", remote_addr, ts, request, status, body_bytes_sent, user_agent,
         CAST(ts AS DATE) AS day,
         (contains(lower(user_agent), 'python') OR contains(lower(user_agent), 'bot')
          OR contains(lower(user_agent), 'spider')) AS is_crawler,
         (contains(user_agent, 'python') OR contains(user_agent, 'bot')
          OR contains(user_agent, 'spider')) AS is_crawler_cs
  FROM parsed WHERE reject_reason IS NULL AND status < 400),
history AS (
  SELECT remote_addr, min(day) AS first_day, max(day) AS last_day FROM valid GROUP BY remote_addr)
"""


def with_access_log(body: str) -> str:
    """Prefix a statement with the access-log parsing CTEs."""
    return "WITH " + ACCESS_LOG_PARSE + body


PARSE_ACCESS_LOG_SQL = with_access_log("SELECT * FROM parsed")

VALID_REQUESTS_SQL = with_access_log(
    "SELECT file_name, \"offset\", remote_addr, ts, request, status, body_bytes_sent, user_agent FROM valid"
)

PAGE_VIEWS_ALL_PAGES_SQL = with_access_log(
    "SELECT request, count(*)::BIGINT AS views FROM valid GROUP BY request"
)

PAGE_UNIQUE_IPS_ALL_PAGES_SQL = with_access_log(
    "SELECT request, count(DISTINCT remote_addr)::BIGINT AS unique_ips FROM valid GROUP BY request"
)

PAGE_VIEWS_JOB_SQL = with_access_log(
    """SELECT request, count(*)::BIGINT AS views FROM valid
    WHERE request IN (SELECT page FROM tracked_pages WHERE list_name = 'page_views')
    GROUP BY request"""
)

PAGE_UNIQUE_IPS_JOB_SQL = with_access_log(
    """SELECT request, count(DISTINCT remote_addr)::BIGINT AS unique_ips FROM valid
    WHERE request IN (SELECT page FROM tracked_pages WHERE list_name = 'unique_ips')
    GROUP BY request"""
)

TRACKED_PAGE_REQUESTS_SQL = with_access_log(
    """SELECT file_name, "offset", remote_addr, ts, request FROM valid
    WHERE request IN (SELECT page FROM tracked_pages WHERE list_name = 'page_views')"""
)

CRAWLER_FREE_PAGE_VIEWS_SQL = with_access_log(
    """SELECT request, count(*)::BIGINT AS views FROM valid
    WHERE NOT is_crawler
      AND request IN (SELECT page FROM tracked_pages WHERE list_name = 'page_views')
    GROUP BY request"""
)

PAGE_USER_AGENTS_JOB_SQL = with_access_log(
    "SELECT request, list_sort(list(DISTINCT user_agent)) AS agents FROM valid GROUP BY request"
)

PAGE_AGENT_PAIRS_SQL = with_access_log(
    "SELECT request, user_agent, count(*)::BIGINT AS n FROM valid GROUP BY request, user_agent"
)

AGENT_FIRST_PAGE_SQL = with_access_log(
    "SELECT user_agent, min(request) AS first_request FROM valid GROUP BY user_agent"
)

USER_AGENT_SHARE_JOB_SQL = with_access_log(
    """SELECT user_agent, count(*)::BIGINT AS n,
           count(*)::DOUBLE / (SELECT count(*) FROM valid) AS share
    FROM valid GROUP BY user_agent"""
)

DAILY_UNIQUE_VISITORS_JOB_SQL = with_access_log(
    "SELECT day, count(DISTINCT remote_addr)::BIGINT AS visitors FROM valid GROUP BY day"
)

HOURLY_PAGE_VIEWS_SQL = with_access_log(
    "SELECT day, hour(ts)::INTEGER AS hour, count(*)::BIGINT AS views FROM valid GROUP BY day, hour(ts)"
)

CRAWLER_FLAGS_SQL = with_access_log(
    "SELECT file_name, \"offset\", user_agent, is_crawler FROM valid"
)

PAGE_CRAWLER_SHARE_JOB_SQL = with_access_log(
    """SELECT request, avg(is_crawler::INTEGER)::DOUBLE AS crawler_share,
           1 - avg(is_crawler::INTEGER)::DOUBLE AS other_share
    FROM valid GROUP BY request"""
)

PAGE_CRAWLER_SHARE_CASE_SENSITIVE_SQL = with_access_log(
    """SELECT request, avg(is_crawler_cs::INTEGER)::DOUBLE AS crawler_share,
           1 - avg(is_crawler_cs::INTEGER)::DOUBLE AS other_share
    FROM valid GROUP BY request"""
)

CUMULATIVE_CRAWLER_SHARE_SQL = with_access_log(
    """, per_page AS (
      SELECT request, sum(is_crawler_cs::INTEGER) AS c, count(*) AS n FROM valid GROUP BY request)
    SELECT request,
           (sum(c) OVER w)::DOUBLE / (sum(n) OVER w) AS crawler_share,
           1 - (sum(c) OVER w)::DOUBLE / (sum(n) OVER w) AS other_share
    FROM per_page
    WINDOW w AS (ORDER BY request COLLATE "C" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
)

DAILY_CRAWLER_SHARE_SQL = with_access_log(
    """SELECT day, count(*)::BIGINT AS requests,
           count(*) FILTER (WHERE is_crawler)::BIGINT AS crawler_requests,
           count(DISTINCT remote_addr) FILTER (WHERE is_crawler)::BIGINT AS crawler_addresses,
           (count(*) FILTER (WHERE is_crawler))::DOUBLE / count(*) AS crawler_share
    FROM valid GROUP BY day"""
)

TOP_PAGES_PER_DAY_SQL = with_access_log(
    """, views AS (SELECT day, request, count(*)::BIGINT AS views FROM valid GROUP BY day, request),
    ranked AS (
      SELECT day, (row_number() OVER (PARTITION BY day ORDER BY views DESC, request COLLATE "C"))::INTEGER
             AS rank, request, views FROM views)
    SELECT * FROM ranked WHERE rank <= 10"""
)

CUMULATIVE_PAGE_REACH_SQL = with_access_log(
    """, listed AS (
      SELECT * FROM valid
      WHERE request IN (SELECT page FROM tracked_pages WHERE list_name = 'unique_ips')),
    pages AS (SELECT DISTINCT request FROM listed)
    SELECT p.request,
           (SELECT count(DISTINCT l.remote_addr) FROM listed l
            WHERE l.request COLLATE "C" <= p.request COLLATE "C")::BIGINT AS cumulative_ips
    FROM pages p"""
)

CUMULATIVE_DAILY_REACH_SQL = with_access_log(
    """, days AS (SELECT DISTINCT day FROM valid)
    SELECT d.day, (SELECT count(DISTINCT v.remote_addr) FROM valid v WHERE v.day <= d.day)::BIGINT
           AS cumulative_visitors
    FROM days d"""
)

NEW_VISITOR_FLAGS_SQL = with_access_log(
    """SELECT v.file_name, v."offset", v.remote_addr, v.request, h.first_day >= DATE '2023-03-19' AS is_new
    FROM valid v JOIN history h USING (remote_addr) WHERE v.day = DATE '2023-03-19'"""
)

_PAGE_STATS = """
    SELECT v.{keys}, count(DISTINCT v.remote_addr)::BIGINT AS visitors, count(*)::BIGINT AS views,
           count(DISTINCT v.remote_addr) FILTER (WHERE {new})::BIGINT AS new_visitors,
           (count(DISTINCT v.remote_addr) FILTER (WHERE {new}))::DOUBLE
             / count(DISTINCT v.remote_addr) AS new_ratio
    FROM valid v JOIN history h USING (remote_addr) {where} GROUP BY {group}"""

PAGE_VISITOR_STATS_JOB_SQL = with_access_log(
    _PAGE_STATS.format(keys="request", new="h.first_day >= v.day",
                       where="WHERE v.day = DATE '2023-03-19'", group="v.request")
)

PAGE_VISITOR_STATS_OTHER_DAYS_SQL = with_access_log(
    _PAGE_STATS.format(keys="request", new="h.first_day = v.day AND h.last_day = v.day",
                       where="WHERE v.day = DATE '2023-03-19'", group="v.request")
)

PAGE_VISITOR_STATS_ALL_DAYS_SQL = with_access_log(
    _PAGE_STATS.format(keys="day, v.request", new="h.first_day >= v.day", where="",
                       group="v.day, v.request")
)

SITE_VISITOR_TOTALS_JOB_SQL = with_access_log(
    """, pages AS (""" + _PAGE_STATS.format(
        keys="request", new="h.first_day >= v.day", where="WHERE v.day = DATE '2023-03-19'",
        group="v.request") + """)
    SELECT sum(visitors)::BIGINT AS visitors, sum(views)::BIGINT AS views,
           sum(new_visitors)::BIGINT AS new_visitors,
           CASE WHEN sum(visitors) > 0 THEN sum(new_visitors)::DOUBLE / sum(visitors) END AS new_ratio
    FROM pages"""
)

SITE_VISITOR_TOTALS_DISTINCT_SQL = with_access_log(
    """SELECT count(DISTINCT v.remote_addr)::BIGINT AS visitors, count(*)::BIGINT AS views,
           count(DISTINCT v.remote_addr) FILTER (WHERE h.first_day >= v.day)::BIGINT AS new_visitors,
           CASE WHEN count(DISTINCT v.remote_addr) > 0 THEN
             (count(DISTINCT v.remote_addr) FILTER (WHERE h.first_day >= v.day))::DOUBLE
             / count(DISTINCT v.remote_addr) END AS new_ratio
    FROM valid v JOIN history h USING (remote_addr) WHERE v.day = DATE '2023-03-19'"""
)

SITE_VISITOR_TOTALS_BY_DAY_SQL = with_access_log(
    _PAGE_STATS.format(keys="day", new="h.first_day >= v.day", where="", group="v.day")
)

PAGE_REPORT_BY_LENGTH_SQL = with_access_log(
    """, pages AS (""" + _PAGE_STATS.format(
        keys="request", new="h.first_day >= v.day", where="WHERE v.day = DATE '2023-03-19'",
        group="v.request") + """)
    SELECT (row_number() OVER (ORDER BY length(request) DESC, request COLLATE "C"))::INTEGER AS position,
           request, visitors, views
    FROM pages"""
)

STATUS_CLASS_COUNTS_SQL = with_access_log(
    """SELECT CAST(ts AS DATE) AS day,
           CASE WHEN status BETWEEN 100 AND 599 THEN CAST(status // 100 AS VARCHAR) || 'xx' ELSE 'other' END
             AS status_class,
           count(*)::BIGINT AS requests
    FROM parsed WHERE reject_reason IS NULL GROUP BY 1, 2"""
)

VISIT_SESSIONS_JOB_SQL = with_access_log(
    """, gaps AS (
      SELECT *, CASE WHEN ts - lag(ts) OVER o <= INTERVAL 1800 SECOND THEN 0 ELSE 1 END AS begins
      FROM valid WINDOW o AS (PARTITION BY remote_addr ORDER BY ts, file_name, "offset")),
    numbered AS (
      SELECT *, sum(begins) OVER (PARTITION BY remote_addr ORDER BY ts, file_name, "offset") AS visit FROM gaps)
    SELECT remote_addr, min(ts) AS started, max(ts) AS ended, (epoch(max(ts)) - epoch(min(ts)))::BIGINT AS seconds,
           count(*)::BIGINT AS views, count(DISTINCT request)::BIGINT AS pages,
           first(request ORDER BY ts, file_name, "offset") AS entry_page,
           last(request ORDER BY ts, file_name, "offset") AS exit_page
    FROM numbered GROUP BY remote_addr, visit"""
)

VISITOR_RETENTION_JOB_SQL = with_access_log(
    """, c AS (
      SELECT first_day, (day - first_day)::INTEGER AS days_later, count(DISTINCT remote_addr)::BIGINT AS visitors
      FROM valid JOIN history USING (remote_addr) GROUP BY ALL)
    SELECT *, visitors::DOUBLE / (SELECT count(*) FROM history h WHERE h.first_day = c.first_day) AS share FROM c"""
)

BROKEN_LINKS_JOB_SQL = with_access_log(
    """SELECT request, replace(referer, '"', '') AS referer, count(*)::BIGINT AS requests,
           count(DISTINCT remote_addr)::BIGINT AS visitors, max(ts) AS last_seen,
           (SELECT count(*) FROM valid v WHERE v.request = p.request)::BIGINT AS page_views
    FROM parsed p WHERE reject_reason IS NULL AND status = 404 GROUP BY 1, 2"""
)

PAGE_TRANSITIONS_JOB_SQL = with_access_log(
    """, n AS (
      SELECT request AS page, CASE WHEN lead(ts) OVER o - ts <= INTERVAL 1800 SECOND THEN lead(request) OVER o END AS next_page
      FROM valid WINDOW o AS (PARTITION BY remote_addr ORDER BY ts, file_name, "offset")),
    c AS (SELECT page, next_page, count(*)::BIGINT AS moves FROM n GROUP BY ALL)
    SELECT *, moves::DOUBLE / sum(moves) OVER (PARTITION BY page) AS share FROM c"""
)

REQUEST_BURSTS_JOB_SQL = with_access_log(
    """, s AS (
      SELECT remote_addr, ts, count(*) OVER (
               PARTITION BY remote_addr ORDER BY ts RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECOND FOLLOWING) AS n,
             count(*) OVER (PARTITION BY remote_addr) AS requests
      FROM parsed WHERE reject_reason IS NULL)
    SELECT remote_addr, requests::BIGINT AS requests, n::BIGINT AS peak_requests, ts AS peak_at FROM s
    QUALIFY row_number() OVER (PARTITION BY remote_addr ORDER BY n DESC, ts) = 1"""
)
