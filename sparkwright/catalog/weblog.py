"""Web access-log jobs over a folder holding ``access_lines``."""

from __future__ import annotations

from sparkwright.plans import weblog as X
from sparkwright.sources.tables import read_table


def _parsed(spark, root):
    return X.parse_access_log(read_table(spark, root, "access_lines"))


def access_log_table(spark, root):
    """Parse the lines; the lines that do not parse are written aside for
    inspection, with their count, and the parsed table is returned."""
    from sparkwright.session import fresh_location
    parsed = _parsed(spark, root)
    X.keep_invalid_lines(parsed, fresh_location(spark, "access_log_invalid"))
    return parsed


_PARSED_CTE = r"""
m AS (
  SELECT value, regexp_matches(value, '^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+)\s*(\S*)" (\d{3}) (\S+)') AS ok,
    regexp_extract(value, '^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+)\s*(\S*)" (\d{3}) (\S+)',
                   ['host', 'client_identd', 'user_id', 'date_time', 'method', 'endpoint',
                    'protocol', 'response_code', 'size']) AS g
  FROM access_lines),
p AS (
  SELECT value, ok,
    CASE WHEN ok THEN g.host END AS host, CASE WHEN ok THEN g.client_identd END AS client_identd,
    CASE WHEN ok THEN g.user_id END AS user_id, CASE WHEN ok THEN g.date_time END AS date_time,
    CASE WHEN ok THEN g.method END AS method, CASE WHEN ok THEN g.endpoint END AS endpoint,
    CASE WHEN ok THEN g.protocol END AS protocol,
    CASE WHEN ok THEN TRY_CAST(g.response_code AS INTEGER) END AS response_code,
    CASE WHEN ok THEN g.size END AS size
  FROM m),
parsed AS (
  SELECT value, host, client_identd, user_id, date_time, method, endpoint, protocol,
    response_code,
    CASE WHEN size = '-' THEN 0
         WHEN regexp_matches(size, '^[0-9]+$') THEN TRY_CAST(size AS BIGINT) END AS content_size,
    try_strptime(regexp_extract(date_time, '^([\w:/]+)\s', 1), '%d/%b/%Y:%H:%M:%S') AS local_time,
    (CASE WHEN substr(regexp_extract(date_time, '[+\-]\d{4}$'), 1, 1) = '-' THEN -1 ELSE 1 END)
      * (TRY_CAST(substr(regexp_extract(date_time, '[+\-]\d{4}$'), 2, 2) AS INTEGER) * 3600
         + TRY_CAST(substr(regexp_extract(date_time, '[+\-]\d{4}$'), 4, 2) AS INTEGER) * 60)
      AS offset_s,
    ok AS is_valid
  FROM p)
"""

ACCESS_LOG_TABLE_SQL = "WITH " + _PARSED_CTE + """
SELECT value, host, client_identd, user_id, date_time, method, endpoint, protocol, response_code,
  content_size, local_time, local_time - to_seconds(offset_s) AS ts, is_valid
FROM parsed
"""


def top_hosts(spark, root):
    return X.top_hosts(_parsed(spark, root))


TOP_HOSTS_SQL = "WITH " + _PARSED_CTE + """
SELECT host, COUNT(*) AS requests FROM parsed WHERE is_valid
GROUP BY host ORDER BY requests DESC, host LIMIT 10
"""


def top_endpoints(spark, root):
    return X.top_endpoints(_parsed(spark, root))


TOP_ENDPOINTS_SQL = "WITH " + _PARSED_CTE + """
SELECT endpoint, COUNT(*) AS requests FROM parsed WHERE is_valid
GROUP BY endpoint ORDER BY requests DESC, endpoint LIMIT 10
"""


def largest_responses(spark, root):
    return X.largest_responses(_parsed(spark, root))


LARGEST_RESPONSES_SQL = "WITH " + _PARSED_CTE + """
SELECT host, endpoint, content_size, local_time - to_seconds(offset_s) AS ts FROM parsed
WHERE is_valid AND content_size IS NOT NULL
ORDER BY content_size DESC, ts ASC, value ASC LIMIT 10
"""


def invalid_access_lines(spark, root):
    """Lines that do not parse, each with how often it occurs."""
    return X.invalid_line_counts(_parsed(spark, root))


INVALID_ACCESS_LINES_SQL = "WITH " + _PARSED_CTE + """
SELECT value, COUNT(*) AS lines FROM parsed WHERE NOT is_valid GROUP BY value
"""


def host_visits(spark, root):
    return X.host_visits(_parsed(spark, root))


HOST_VISITS_SQL = "WITH " + _PARSED_CTE + """,
r AS (SELECT host, local_time - to_seconds(offset_s) AS ts, response_code, content_size
      FROM parsed WHERE is_valid AND local_time IS NOT NULL AND offset_s IS NOT NULL),
s AS (SELECT *, lag(ts) OVER (PARTITION BY host ORDER BY ts) AS last FROM r),
v AS (SELECT *, SUM(CASE WHEN last IS NULL OR ts - last > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
        OVER (PARTITION BY host ORDER BY ts) AS visit FROM s)
SELECT host, CAST(visit AS BIGINT) AS visit, MIN(ts) AS started_at, MAX(ts) AS ended_at,
  COUNT(*) AS requests, COUNT(*) FILTER (response_code >= 400) AS errors,
  CAST(COALESCE(SUM(content_size), 0) AS BIGINT) AS bytes
FROM v GROUP BY host, visit
"""
