"""Reference SQL (DuckDB dialect) stating what the jobs on visitors return; see ``reference_sql``."""

from logtide.plans.reference_sql import PARSED_LINES

CRAWLER_CLIENTS = PARSED_LINES + """
, s AS (SELECT ip, resource, count(*) OVER (PARTITION BY ip ORDER BY ts RANGE BETWEEN CURRENT ROW AND INTERVAL '3599.999999 seconds' FOLLOWING) AS n FROM req)
SELECT ip, count(*) AS requests, count(*) FILTER (WHERE split_part(resource, '?', 1) = '/robots.txt') AS robots_fetches,
       max(n) AS peak, count(*) / (SELECT count(*) FROM req) AS pv_share
FROM s GROUP BY ip HAVING max(n) >= 60 OR count(*) FILTER (WHERE split_part(resource, '?', 1) = '/robots.txt') > 0
"""

SERVER_ERROR_INCIDENTS = PARSED_LINES + """
, w AS (SELECT *, CAST(floor(epoch(ts) / 600) AS BIGINT) AS w, status BETWEEN 500 AND 599 AS bad FROM req),
b AS (SELECT w FROM w GROUP BY w HAVING count(*) FILTER (WHERE bad) > 0 AND 10 * count(*) FILTER (WHERE bad) >= count(*)),
r AS (SELECT w, w - row_number() OVER (ORDER BY w) AS run FROM b),
e AS (SELECT r.run, w.* FROM w JOIN r USING (w)),
t AS (SELECT run, resource, row_number() OVER (PARTITION BY run ORDER BY count(*) DESC, resource) AS k FROM e WHERE bad GROUP BY run, resource)
SELECT to_timestamp(min(w) * 600) AS incident_start, to_timestamp((max(w) + 1) * 600) AS incident_end, count(*) AS requests,
       count(*) FILTER (WHERE bad) AS server_errors, count(DISTINCT ip) FILTER (WHERE bad) AS clients,
       (SELECT resource FROM t WHERE t.run = e.run AND k = 1) AS top_resource
FROM e GROUP BY run
"""

VISIT_PAGE_FLOW = PARSED_LINES + """
, s AS (SELECT split_part(resource, '?', 1) AS from_path, ts, lead(ts) OVER o AS next_ts, lead(split_part(resource, '?', 1)) OVER o AS next_path
        FROM req WINDOW o AS (PARTITION BY ip ORDER BY ts, source, byte_offset)),
steps AS (SELECT from_path, CASE WHEN next_ts - ts <= INTERVAL 30 MINUTE THEN next_path END AS to_path FROM s)
SELECT from_path, to_path, count(*) AS steps, count(*) / sum(count(*)) OVER (PARTITION BY from_path) AS share FROM steps GROUP BY from_path, to_path
"""

# Lines of ten tokens that are well-formed by themselves, a quoted referrer and a quoted user agent.
_HEADS = PARSED_LINES.replace("FROM access_lines", "FROM heads")
_REFERRED_LINES = (
    "WITH c AS (SELECT DISTINCT source, byte_offset, regexp_replace(line, '[ ' || chr(13) || chr(10) || ']+$', '') AS line FROM access_lines),"
    + r"""
x AS (SELECT source, byte_offset, regexp_extract(line, '(?s)^((?:[^ ]* ){9}[^ ]*) "((?:[^"\\]|\\.)*)" "((?:[^"\\]|\\.)*)"$', ['line', 'referrer', 'agent']) AS x FROM c),
heads AS (SELECT source, byte_offset, x.line AS line, x.referrer AS referrer FROM x WHERE x.referrer NOT IN ('', '-')),
""" + _HEADS.lstrip().removeprefix("WITH ")
)

TOP_REFERRERS = _REFERRED_LINES + """
, n AS (SELECT log_date, referrer, count(*) AS count FROM req JOIN heads USING (source, byte_offset) GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY log_date ORDER BY count DESC, referrer) AS INTEGER) AS rank FROM n QUALIFY rank <= 10
"""

BROKEN_LINKS = _REFERRED_LINES + """
SELECT referrer, resource, count(*) AS hits, count(DISTINCT ip) AS clients, min(ts) AS first_ts, max(ts) AS last_ts
FROM req JOIN heads USING (source, byte_offset) WHERE status = 404 GROUP BY ALL
"""

SLOW_GROWTH_RESOURCES = PARSED_LINES + """
, n AS (SELECT CAST(date_trunc('week', log_date) AS DATE) AS week, resource, count(*) AS n FROM req GROUP BY ALL),
whole AS (SELECT CAST(date_trunc('week', log_date) AS DATE) AS week FROM req GROUP BY 1 HAVING count(DISTINCT log_date) = 7),
b AS (SELECT n.week, n.resource, coalesce(p.n, 0) AS p, n.n FROM n LEFT JOIN n p ON p.resource = n.resource AND p.week = n.week - 7
      WHERE n.week IN (FROM whole) AND n.week - 7 IN (FROM whole))
SELECT week, resource, p / 7 AS previous_daily, n / 7 AS daily, (n - p) / 7 AS rise,
       CAST(row_number() OVER (PARTITION BY week ORDER BY n - p DESC, resource) AS INTEGER) AS rank FROM b WHERE n > p QUALIFY rank <= 20
"""
