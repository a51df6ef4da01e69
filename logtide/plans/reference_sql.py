"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a complete query over the tables registered as views under
their own names. The test suite runs them with DuckDB on small tables and
compares the rows with the Spark jobs, so the SQL is written for clarity,
not speed: it parses every line again with DuckDB's own string and time
functions and shares no code with the Spark parser.
"""

# Every distinct line with its parsed fields.
PARSED_LINES = r"""
WITH raw AS (
  SELECT DISTINCT ON (source, byte_offset) source, byte_offset, line FROM access_lines
), tok AS (
  SELECT source, byte_offset, line,
         string_split(regexp_replace(line, '[ ' || chr(13) || chr(10) || ']+$', ''), ' ') AS t
  FROM raw
), f AS (
  SELECT source, byte_offset, line,
         t[1] AS ip,
         CASE WHEN t[2] = '-' THEN NULL ELSE t[2] END AS ident,
         CASE WHEN t[3] = '-' THEN NULL ELSE t[3] END AS auth_user,
         regexp_replace(t[4], '^\[', '') AS time_text,
         regexp_replace(t[5], '\]$', '') AS utc_offset,
         replace(t[6], '"', '') AS method,
         t[7] AS resource,
         replace(t[8], '"', '') AS protocol,
         CASE WHEN regexp_full_match(t[9], '[0-9]+') THEN TRY_CAST(t[9] AS INTEGER) END AS status,
         CASE WHEN regexp_full_match(t[10], '[0-9]+') THEN TRY_CAST(t[10] AS BIGINT) END AS bytes,
         CAST(len(t) AS INTEGER) AS n_fields
  FROM tok
), g AS (
  SELECT *,
         CASE WHEN regexp_full_match(time_text, '[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
               AND regexp_full_match(utc_offset, '[+-][0-9]{4}')
              THEN try_strptime(time_text || ' ' || utc_offset, '%d/%b/%Y:%H:%M:%S %z') END AS ts
  FROM f
), parsed AS (
  SELECT *,
         CASE WHEN ts IS NOT NULL THEN try_strptime(time_text, '%d/%b/%Y:%H:%M:%S') END AS local_ts,
         (n_fields = 10 AND ts IS NOT NULL AND status IS NOT NULL) AS well_formed
  FROM g
), req AS (
  SELECT *, CAST(local_ts AS DATE) AS log_date FROM parsed WHERE well_formed
), clients AS (
  SELECT split_part(regexp_replace(line, '[ ' || chr(13) || chr(10) || ']+$', ''), ' ', 1) AS ip,
         count(*) AS count
  FROM raw GROUP BY 1
), located AS (
  SELECT c.ip, c.count, r.range_id, r.country, r.area, r.province, r.city, r.county, r.isp,
         r.lon, r.lat
  FROM (
    SELECT ip, count,
           CASE WHEN regexp_full_match(ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
                 AND CAST(split_part(ip, '.', 1) AS BIGINT) <= 255
                 AND CAST(split_part(ip, '.', 2) AS BIGINT) <= 255
                 AND CAST(split_part(ip, '.', 3) AS BIGINT) <= 255
                 AND CAST(split_part(ip, '.', 4) AS BIGINT) <= 255
                THEN CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216
                   + CAST(split_part(ip, '.', 2) AS BIGINT) * 65536
                   + CAST(split_part(ip, '.', 3) AS BIGINT) * 256
                   + CAST(split_part(ip, '.', 4) AS BIGINT) END AS ip_num
    FROM clients
  ) c
  LEFT JOIN ip_ranges r ON c.ip_num BETWEEN r.ip_start AND r.ip_end
), geo AS (
  SELECT ip, range_id,
         CASE WHEN range_id IS NULL THEN 'XX' ELSE country END AS country,
         CASE WHEN range_id IS NULL THEN 'XX' ELSE area END AS area,
         CASE WHEN range_id IS NULL THEN 'XX' ELSE province END AS province,
         CASE WHEN range_id IS NULL THEN 'XX' ELSE city END AS city,
         CASE WHEN range_id IS NULL THEN 'XX' ELSE county END AS county,
         CASE WHEN range_id IS NULL THEN 'XX' ELSE isp END AS isp,
         lon, lat, count
  FROM located
)
"""

# Typed fields of every distinct line.
PARSE_ACCESS_LOG = PARSED_LINES + """
SELECT source, byte_offset, ip, ident, auth_user, time_text, utc_offset, method, resource,
       protocol, status, bytes, n_fields, ts, local_ts, well_formed
FROM parsed
"""

# Lines, well-formed requests and malformed lines.
TOTAL_REQUESTS = PARSED_LINES + """
SELECT count(*) AS lines, count(*) FILTER (WHERE well_formed) AS requests,
       count(*) FILTER (WHERE NOT well_formed) AS malformed
FROM parsed
"""

# Malformed lines with the reason.
MALFORMED_LINES = PARSED_LINES + """
SELECT source, byte_offset, line, n_fields,
       CASE WHEN n_fields <> 10 THEN 'field_count' WHEN ts IS NULL THEN 'bad_time'
            ELSE 'bad_status' END AS reason
FROM parsed WHERE NOT well_formed
"""

# Lines per client address.
CLIENT_REQUEST_COUNTS = PARSED_LINES + "SELECT ip, count FROM clients"

# All clients ranked by count, ties by address.
SORTED_CLIENT_COUNTS = PARSED_LINES + """
SELECT ip, count, CAST(row_number() OVER (ORDER BY count DESC, ip) AS INTEGER) AS rank FROM clients
"""

# The 20 clients with most lines.
TOP_CLIENTS = PARSED_LINES + """
SELECT * FROM (
  SELECT ip, count, CAST(row_number() OVER (ORDER BY count DESC, ip) AS INTEGER) AS rank FROM clients
) WHERE rank <= 20
"""

# Requests per method and status.
METHOD_STATUS_MATRIX = PARSED_LINES + """
SELECT method, status, count(*) AS count FROM req GROUP BY method, status
"""

# Requests per method.
METHOD_COUNTS = PARSED_LINES + """
SELECT method AS method_name, count(*) AS count FROM req GROUP BY method
"""

# Requests per status.
STATUS_COUNTS = PARSED_LINES + """
SELECT status AS status_code, count(*) AS count FROM req GROUP BY status
"""

# Requests per hour of the logged day.
PV_BY_TIME_OF_DAY = PARSED_LINES + """
SELECT CAST(hour(local_ts) * 60 AS INTEGER) AS minute_of_day, count(*) AS pv FROM req GROUP BY 1
"""

# Requests per resource and status outside 200.
ABNORMAL_RESOURCES = PARSED_LINES + """
SELECT resource, status, count(*) AS count FROM req WHERE status <> 200 GROUP BY resource, status
"""

# The 20 busiest seconds of each month.
PEAK_TIME_POINTS = PARSED_LINES + """
SELECT * FROM (
  SELECT month, time_point, pv,
         CAST(row_number() OVER (PARTITION BY month ORDER BY pv DESC, time_point) AS INTEGER) AS rank
  FROM (
    SELECT strftime(local_ts, '%Y-%m') AS month, strftime(local_ts, '%Y-%m-%d %H:%M:%S') AS time_point,
           count(*) AS pv
    FROM req GROUP BY 1, 2
  )
) WHERE rank <= 20
"""

# The 20 most requested resources.
TOP_RESOURCES = PARSED_LINES + """
SELECT * FROM (
  SELECT resource, count, CAST(row_number() OVER (ORDER BY count DESC, resource) AS INTEGER) AS rank
  FROM (SELECT resource, count(*) AS count FROM req GROUP BY resource)
) WHERE rank <= 20
"""

# The 5 busiest minutes of each day.
PEAK_MINUTES_PER_DAY = PARSED_LINES + """
SELECT * FROM (
  SELECT CAST(substr(minute, 1, 10) AS DATE) AS log_date, minute, pv,
         CAST(row_number() OVER (PARTITION BY substr(minute, 1, 10) ORDER BY pv DESC, minute) AS INTEGER) AS rank
  FROM (SELECT strftime(local_ts, '%Y-%m-%d %H:%M') AS minute, count(*) AS pv FROM req GROUP BY 1)
) WHERE rank <= 5
"""

# The 10 most requested resources of each day.
TOP_RESOURCES_PER_DAY = PARSED_LINES + """
SELECT * FROM (
  SELECT log_date, resource, count,
         CAST(row_number() OVER (PARTITION BY log_date ORDER BY count DESC, resource) AS INTEGER) AS rank
  FROM (SELECT log_date, resource, count(*) AS count FROM req GROUP BY 1, 2)
) WHERE rank <= 10
"""

# Requests, first and last instant and active days per client.
CLIENT_ACTIVITY_SPAN = PARSED_LINES + """
SELECT ip, count(*) AS requests, min(ts) AS first_ts, max(ts) AS last_ts,
       CAST(count(DISTINCT log_date) AS INTEGER) AS active_days
FROM req GROUP BY ip
"""

# Active, new and returning clients per day.
NEW_CLIENTS_BY_DAY = PARSED_LINES + """
, days AS (SELECT DISTINCT ip, log_date FROM req),
first AS (SELECT ip, min(log_date) AS first_day FROM days GROUP BY ip)
SELECT d.log_date, count(*) AS active, count(*) FILTER (WHERE d.log_date = f.first_day) AS new_clients,
       count(*) FILTER (WHERE d.log_date <> f.first_day) AS returning
FROM days d JOIN first f USING (ip) GROUP BY d.log_date
"""

# Visits of each client split at pauses over 30 minutes.
VISIT_SESSIONS = PARSED_LINES + """
, ordered AS (
  SELECT ip, ts, resource,
         CASE WHEN lag(ts) OVER (PARTITION BY ip ORDER BY ts) IS NULL
                OR epoch(ts) - epoch(lag(ts) OVER (PARTITION BY ip ORDER BY ts)) > 1800
              THEN 1 ELSE 0 END AS starts
  FROM req
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY ip ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit FROM ordered
)
SELECT ip, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests,
       count(DISTINCT resource) AS resources
FROM numbered GROUP BY ip, visit
"""

# Requests and clients per /24 network.
PV_BY_SUBNET = PARSED_LINES + """
, v4 AS (
  SELECT ip FROM req
  WHERE regexp_full_match(ip, '[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}')
    AND CAST(split_part(ip, '.', 1) AS BIGINT) <= 255 AND CAST(split_part(ip, '.', 2) AS BIGINT) <= 255
    AND CAST(split_part(ip, '.', 3) AS BIGINT) <= 255 AND CAST(split_part(ip, '.', 4) AS BIGINT) <= 255
)
SELECT CAST(split_part(ip, '.', 1) AS BIGINT) || '.' || CAST(split_part(ip, '.', 2) AS BIGINT) || '.'
       || CAST(split_part(ip, '.', 3) AS BIGINT) || '.0/24' AS subnet,
       count(*) AS pv,
       count(DISTINCT CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(ip, '.', 2) AS BIGINT) * 65536
                      + CAST(split_part(ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(ip, '.', 4) AS BIGINT)) AS clients
FROM v4 GROUP BY 1
"""

# Requests and bytes per file extension.
PV_BY_RESOURCE_TYPE = PARSED_LINES + """
, named AS (
  SELECT bytes, string_split(split_part(resource, '?', 1), '/')[-1] AS name FROM req
)
SELECT CASE WHEN contains(name, '.') THEN lower(string_split(name, '.')[-1]) ELSE '' END AS extension,
       count(*) AS pv, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
FROM named GROUP BY 1
"""

# The 20 most requested paths.
TOP_PATHS = PARSED_LINES + """
SELECT * FROM (
  SELECT path, count, CAST(row_number() OVER (ORDER BY count DESC, path) AS INTEGER) AS rank
  FROM (SELECT split_part(resource, '?', 1) AS path, count(*) AS count FROM req GROUP BY 1)
) WHERE rank <= 20
"""

# Requests and distinct clients per day.
PV_UV_BY_DAY = PARSED_LINES + """
SELECT log_date, count(*) AS pv, count(DISTINCT ip) AS uv FROM req GROUP BY log_date
"""

# Requests and distinct clients per hour.
PV_BY_HOUR = PARSED_LINES + """
SELECT date_trunc('hour', local_ts) AS hour_start, count(*) AS pv, count(DISTINCT ip) AS clients
FROM req GROUP BY 1
"""

# Requests per status class and hour with the class's share.
STATUS_CLASS_BY_HOUR = PARSED_LINES + """
SELECT hour_start, status_class, requests, requests / sum(requests) OVER (PARTITION BY hour_start) AS share
FROM (
  SELECT date_trunc('hour', local_ts) AS hour_start,
         CASE WHEN status BETWEEN 100 AND 599 THEN CAST(status // 100 AS VARCHAR) || 'xx' ELSE 'other' END
           AS status_class,
         count(*) AS requests
  FROM req GROUP BY 1, 2
)
"""

# Requests, client and server errors per resource.
ERROR_RATE_BY_RESOURCE = PARSED_LINES + """
SELECT resource, count(*) AS requests,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
       (count(*) FILTER (WHERE status BETWEEN 500 AND 599)) / count(*) AS server_error_rate
FROM req GROUP BY resource
"""

# Requests, bytes and requests without bytes per day.
BYTES_BY_DAY = PARSED_LINES + """
SELECT log_date, count(*) AS requests, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE bytes IS NULL) AS no_bytes
FROM req GROUP BY log_date
"""

# The 20 clients that received most bytes.
TOP_CLIENTS_BY_BYTES = PARSED_LINES + """
SELECT * FROM (
  SELECT ip, bytes, requests, CAST(row_number() OVER (ORDER BY bytes DESC, ip) AS INTEGER) AS rank
  FROM (SELECT ip, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes, count(*) AS requests FROM req GROUP BY ip)
) WHERE rank <= 20
"""

# Response size statistics per status.
BYTES_STATS_BY_STATUS = PARSED_LINES + """
SELECT status, count(*) AS requests, count(bytes) AS sized, min(bytes) AS min_bytes, max(bytes) AS max_bytes,
       CAST(sum(bytes) AS BIGINT) AS sum_bytes, avg(bytes) AS avg_bytes
FROM req GROUP BY status
"""

# Epoch seconds with the time of day on 2013-05-30 in the line's offset.
REQUEST_TIMES_PINNED_DATE = PARSED_LINES + """
SELECT source, byte_offset,
       CAST(epoch(DATE '2013-05-30') + hour(local_ts) * 3600 + minute(local_ts) * 60 + second(local_ts)
            - (CASE WHEN substr(utc_offset, 1, 1) = '-' THEN -1 ELSE 1 END)
              * (CAST(substr(utc_offset, 2, 2) AS INTEGER) * 3600 + CAST(substr(utc_offset, 4, 2) AS INTEGER) * 60)
            AS BIGINT) AS time_stamp
FROM req
"""

# Per file: lines, re-read rows, well-formed, malformed, blank lines and time range.
LOG_QUALITY_BY_SOURCE = PARSED_LINES + """
, copies AS (SELECT source, count(*) AS rows FROM access_lines GROUP BY source)
SELECT p.source, count(*) AS lines, any_value(c.rows) - count(*) AS repeated_rows,
       count(*) FILTER (WHERE well_formed) AS well_formed,
       count(*) FILTER (WHERE NOT well_formed) AS malformed,
       count(*) FILTER (WHERE regexp_replace(line, '[ ' || chr(13) || chr(10) || ']+$', '') = '') AS blank,
       min(ts) FILTER (WHERE well_formed) AS first_ts, max(ts) FILTER (WHERE well_formed) AS last_ts
FROM parsed p JOIN copies c USING (source) GROUP BY p.source
"""

# Well-formed lines logged on another day than their folder's.
LATE_ARRIVING_LINES = PARSED_LINES + """
, dated AS (
  SELECT source, byte_offset, log_date,
         TRY_CAST(regexp_extract(source, '(^|/)dt=([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)', 2) AS DATE) AS file_date
  FROM req
)
SELECT source, byte_offset, file_date, log_date, CAST(file_date - log_date AS INTEGER) AS days_late
FROM dated WHERE file_date IS NOT NULL AND file_date <> log_date
"""

# Trimmed non-blank texts on two or more lines.
DUPLICATE_REQUEST_LINES = PARSED_LINES + """
SELECT line, count(*) AS occurrences, count(DISTINCT source) AS sources
FROM (SELECT source, regexp_replace(line, '[ ' || chr(13) || chr(10) || ']+$', '') AS line FROM raw)
WHERE line <> '' GROUP BY line HAVING count(*) >= 2
"""

# Every client with its range's place and operator.
CLIENT_GEO_BY_RANGES = PARSED_LINES + """
SELECT ip, range_id, country, area, province, city, county, isp, count FROM geo
"""

# Every client with its range's province, city and coordinates.
CLIENT_LOCATION_BY_RANGES = PARSED_LINES + """
SELECT ip, range_id, province, city, lon, lat, count FROM geo
"""

# Page views and clients per province.
PV_BY_PROVINCE = PARSED_LINES + """
SELECT province, CAST(sum(count) AS BIGINT) AS pv, count(*) AS clients FROM geo GROUP BY province
"""

# Page views and clients per province and operator.
ISP_BY_PROVINCE = PARSED_LINES + """
SELECT province, isp, CAST(sum(count) AS BIGINT) AS pv, count(*) AS clients FROM geo GROUP BY province, isp
"""

# Page views and clients per operator.
PV_BY_ISP = PARSED_LINES + """
SELECT isp, CAST(sum(count) AS BIGINT) AS pv, count(*) AS clients FROM geo GROUP BY isp
"""

# Page views and clients at every level from country to city.
PV_GEO_ROLLUP = PARSED_LINES + """
SELECT CAST((country IS NOT NULL)::INT + (area IS NOT NULL)::INT + (province IS NOT NULL)::INT
            + (city IS NOT NULL)::INT AS INTEGER) AS level,
       country, area, province, city, CAST(sum(count) AS BIGINT) AS pv, count(*) AS clients
FROM geo GROUP BY ROLLUP (country, area, province, city)
"""

# The 10 clients with most lines per province.
TOP_CLIENTS_PER_PROVINCE = PARSED_LINES + """
SELECT * FROM (
  SELECT province, ip, count,
         CAST(row_number() OVER (PARTITION BY province ORDER BY count DESC, ip) AS INTEGER) AS rank
  FROM geo
) WHERE rank <= 10
"""

# Clients in no range, with the kind of address.
UNMATCHED_CLIENTS = PARSED_LINES + """
SELECT l.ip, l.count,
       CASE WHEN regexp_full_match(l.ip, '[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}')
                 AND CAST(split_part(l.ip, '.', 1) AS BIGINT) <= 255 AND CAST(split_part(l.ip, '.', 2) AS BIGINT) <= 255
                 AND CAST(split_part(l.ip, '.', 3) AS BIGINT) <= 255 AND CAST(split_part(l.ip, '.', 4) AS BIGINT) <= 255
            THEN 'ipv4' WHEN contains(l.ip, ':') THEN 'ipv6' ELSE 'invalid' END AS kind
FROM located l WHERE l.range_id IS NULL
"""

# Requests and distinct clients per day and province.
PV_BY_PROVINCE_BY_DAY = PARSED_LINES + """
SELECT r.log_date, g.province, count(*) AS pv, count(DISTINCT r.ip) AS clients
FROM req r JOIN geo g USING (ip) GROUP BY 1, 2
"""

# Requests per province and hour of day.
HOURLY_PV_BY_PROVINCE = PARSED_LINES + """
SELECT g.province, CAST(hour(r.local_ts) AS INTEGER) AS hour_of_day, count(*) AS pv
FROM req r JOIN geo g USING (ip) GROUP BY 1, 2
"""

# Decoded operator replies.
DECODE_ISP_REPLIES = r"""
WITH d AS (
  SELECT DISTINCT ON (ip, requested_at) ip, requested_at, http_status,
         CASE WHEN json_valid(body) THEN body END AS body
  FROM isp_replies
), ok AS (
  SELECT *, coalesce(http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
                     AND json_type(body, '$.code') IN ('UBIGINT', 'BIGINT')
                     AND CAST(json_extract(body, '$.code') AS BIGINT) = 0
                     AND json_type(body, '$.data') = 'OBJECT', false) AS success
  FROM d
)
SELECT ip, requested_at, CASE WHEN success THEN 0 ELSE -1 END AS code,
       CASE WHEN success THEN json_extract_string(body, '$.data.country') ELSE 'XX' END AS country,
       CASE WHEN success THEN json_extract_string(body, '$.data.area') ELSE 'XX' END AS area,
       CASE WHEN success THEN json_extract_string(body, '$.data.region') ELSE 'XX' END AS province,
       CASE WHEN success THEN json_extract_string(body, '$.data.city') ELSE 'XX' END AS city,
       CASE WHEN success THEN json_extract_string(body, '$.data.county') ELSE 'XX' END AS county,
       CASE WHEN success THEN json_extract_string(body, '$.data.isp') ELSE 'XX' END AS isp
FROM ok
"""

# Decoded location replies.
DECODE_LOCATION_REPLIES = r"""
WITH d AS (
  SELECT DISTINCT ON (ip, requested_at) ip, requested_at, http_status,
         CASE WHEN json_valid(body) THEN body END AS body
  FROM location_replies
), ok AS (
  SELECT *, coalesce(http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
                     AND ((json_type(body, '$.status') IN ('UBIGINT', 'BIGINT')
                           AND CAST(json_extract(body, '$.status') AS BIGINT) = 0)
                          OR (json_type(body, '$.status') = 'VARCHAR'
                              AND json_extract_string(body, '$.status') = '0')), false) AS success,
            TRY_CAST(json_extract_string(body, '$.content.point.x') AS DOUBLE) AS x,
            TRY_CAST(json_extract_string(body, '$.content.point.y') AS DOUBLE) AS y
  FROM d
)
SELECT ip, requested_at, success AS ok,
       CASE WHEN success THEN json_extract_string(body, '$.content.address_detail.province') ELSE 'XX' END AS province,
       CASE WHEN success THEN json_extract_string(body, '$.content.address_detail.city') ELSE 'XX' END AS city,
       CASE WHEN success AND NOT isnan(x) AND NOT isinf(x) THEN x END AS lon,
       CASE WHEN success AND NOT isnan(y) AND NOT isinf(y) THEN y END AS lat
FROM ok
"""

# Every client with its latest operator reply.
ISP_ENRICHMENT = PARSED_LINES + """
, dec AS (""" + DECODE_ISP_REPLIES + """
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ip ORDER BY requested_at DESC) AS rn FROM dec
  ) WHERE rn = 1
)
SELECT c.ip,
       CASE WHEN l.code = 0 THEN l.city ELSE 'XX' END AS city,
       CASE WHEN l.code = 0 THEN l.province ELSE 'XX' END AS province,
       CASE WHEN l.code = 0 THEN l.isp ELSE 'XX' END AS isp,
       c.count
FROM clients c LEFT JOIN latest l USING (ip)
"""

# Every client with its latest location reply.
LOCATION_ENRICHMENT = PARSED_LINES + """
, dec AS (""" + DECODE_LOCATION_REPLIES + """
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ip ORDER BY requested_at DESC) AS rn FROM dec
  ) WHERE rn = 1
)
SELECT c.ip,
       CASE WHEN l.ok THEN l.province ELSE 'XX' END AS province,
       CASE WHEN l.ok THEN l.city ELSE 'XX' END AS city,
       CASE WHEN l.ok THEN l.lon END AS lon,
       CASE WHEN l.ok THEN l.lat END AS lat,
       c.count
FROM clients c LEFT JOIN latest l USING (ip)
"""

# Newest successful operator reply per address, else its newest failure.
ISP_REPLY_CACHE = "WITH dec AS (" + DECODE_ISP_REPLIES + """)
SELECT ip, requested_at, code, country, area, province, city, county, isp FROM (
  SELECT *, row_number() OVER (PARTITION BY ip ORDER BY (code = 0) DESC, requested_at DESC) AS rn FROM dec
) WHERE rn = 1
"""

# Newest successful location reply per address, else its newest failure.
LOCATION_REPLY_CACHE = "WITH dec AS (" + DECODE_LOCATION_REPLIES + """)
SELECT ip, requested_at, ok, province, city, lon, lat FROM (
  SELECT *, row_number() OVER (PARTITION BY ip ORDER BY ok DESC, requested_at DESC) AS rn FROM dec
) WHERE rn = 1
"""

# Range problems: inverted, out of space, duplicate ids and overlapping pairs.
VALIDATE_IP_RANGES = """
SELECT range_id, 'inverted' AS problem, CAST(NULL AS BIGINT) AS other_range_id FROM ip_ranges WHERE ip_start > ip_end
UNION ALL
SELECT range_id, 'out_of_space', NULL FROM ip_ranges
WHERE ip_start < 0 OR ip_end < 0 OR ip_start > 4294967295 OR ip_end > 4294967295
UNION ALL
SELECT range_id, 'duplicate_id', NULL FROM ip_ranges GROUP BY range_id HAVING count(*) > 1
UNION ALL
SELECT DISTINCT least(a.range_id, b.range_id), 'overlap', greatest(a.range_id, b.range_id)
FROM ip_ranges a JOIN ip_ranges b
  ON a.ip_start <= b.ip_end AND b.ip_start <= a.ip_end
 AND (a.range_id, a.ip_start, a.ip_end) <> (b.range_id, b.ip_start, b.ip_end)
WHERE a.ip_start <= a.ip_end AND b.ip_start <= b.ip_end
"""

# Outcome of both lookup services per client, counted per service and outcome.
CLIENT_REPLY_COVERAGE = PARSED_LINES + """
, isp_cache AS (""" + ISP_REPLY_CACHE + """
), loc_cache AS (""" + LOCATION_REPLY_CACHE + """
), flags AS (
  SELECT c.ip, c.count, i.code = 0 AS isp_ok, l.ok AS loc_ok
  FROM clients c LEFT JOIN isp_cache i ON i.ip = c.ip LEFT JOIN loc_cache l ON l.ip = c.ip
)
SELECT 'isp' AS service,
       CASE WHEN isp_ok IS NULL THEN 'missing' WHEN isp_ok THEN 'ok' ELSE 'failed' END AS outcome,
       count(*) AS clients, CAST(sum(count) AS BIGINT) AS pv
FROM flags GROUP BY 1, 2
UNION ALL
SELECT 'location', CASE WHEN loc_ok IS NULL THEN 'missing' WHEN loc_ok THEN 'ok' ELSE 'failed' END,
       count(*), CAST(sum(count) AS BIGINT)
FROM flags GROUP BY 1, 2
"""

# Matched clients whose successful operator reply names another province or operator.
ISP_REPLY_RANGE_DISAGREEMENTS = PARSED_LINES + """
, isp_cache AS (""" + ISP_REPLY_CACHE + r"""
), pairs AS (
  SELECT g.ip, g.count, c.province AS reply_province, g.province AS range_province,
         c.isp AS reply_isp, g.isp AS range_isp
  FROM geo g JOIN isp_cache c ON c.ip = g.ip
  WHERE g.range_id IS NOT NULL AND c.code = 0
), compared AS (
  SELECT *,
         lower(regexp_replace(reply_province, '^\s+|\s+$', '', 'g'))
           IS DISTINCT FROM lower(regexp_replace(range_province, '^\s+|\s+$', '', 'g')) AS dp,
         lower(regexp_replace(reply_isp, '^\s+|\s+$', '', 'g'))
           IS DISTINCT FROM lower(regexp_replace(range_isp, '^\s+|\s+$', '', 'g')) AS di
  FROM pairs
)
SELECT ip, count, reply_province, range_province, reply_isp, range_isp,
       CASE WHEN dp AND di THEN 'both' WHEN dp THEN 'province' ELSE 'isp' END AS field
FROM compared WHERE dp OR di
"""

# Page views and clients per map point, coordinates rounded half away from zero.
PV_BY_MAP_POINT = "WITH le AS (" + LOCATION_ENRICHMENT + """)
SELECT province, city,
       CAST(round(CAST(lon AS DECIMAL(18, 6)), 2) AS DOUBLE) AS lon_cell,
       CAST(round(CAST(lat AS DECIMAL(18, 6)), 2) AS DOUBLE) AS lat_cell,
       CAST(sum(count) AS BIGINT) AS pv, count(*) AS clients
FROM le WHERE lon IS NOT NULL AND lat IS NOT NULL GROUP BY 1, 2, 3, 4
"""

# Every client with the answers of both lookup services.
CLIENT_GEO_PROFILE = "WITH ie AS (" + ISP_ENRICHMENT + "), le AS (" + LOCATION_ENRICHMENT + """)
SELECT ie.ip, ie.count, ie.province, ie.city, ie.isp, le.province AS loc_province,
       le.city AS loc_city, le.lon, le.lat
FROM ie JOIN le ON le.ip = ie.ip
"""

# Requests and bytes per day and client.
DAILY_CLIENT_COUNTS = PARSED_LINES + """
SELECT log_date, ip, count(*) AS count, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
FROM req GROUP BY log_date, ip
"""

# The rows of the city table.
READ_CITY_NAMES = "SELECT city_id, name, province FROM cities"

# Every non-NULL message of both topics with its parsed fields.
PARSED_MESSAGES = r"""
WITH m AS (
  SELECT topic, kafka_partition, msg_offset, msg_ts, value FROM log_messages
  WHERE value IS NOT NULL AND topic IN ('weblog-web', 'weblog-api')
), tok AS (
  SELECT *, regexp_replace(value, '[ ' || chr(13) || chr(10) || ']+$', '') AS trimmed,
         string_split(regexp_replace(value, '[ ' || chr(13) || chr(10) || ']+$', ''), ' ') AS t
  FROM m
), f AS (
  SELECT topic, kafka_partition, msg_offset, msg_ts, value, split_part(trimmed, ' ', 1) AS client,
         t[1] AS ip,
         CASE WHEN t[2] = '-' THEN NULL ELSE t[2] END AS ident,
         CASE WHEN t[3] = '-' THEN NULL ELSE t[3] END AS auth_user,
         regexp_replace(t[4], '^\[', '') AS time_text,
         regexp_replace(t[5], '\]$', '') AS utc_offset,
         replace(t[6], '"', '') AS method,
         t[7] AS resource,
         replace(t[8], '"', '') AS protocol,
         CASE WHEN regexp_full_match(t[9], '[0-9]+') THEN TRY_CAST(t[9] AS INTEGER) END AS status,
         CASE WHEN regexp_full_match(t[10], '[0-9]+') THEN TRY_CAST(t[10] AS BIGINT) END AS bytes,
         CAST(len(t) AS INTEGER) AS n_fields
  FROM tok
), g AS (
  SELECT *,
         CASE WHEN regexp_full_match(time_text, '[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
               AND regexp_full_match(utc_offset, '[+-][0-9]{4}')
              THEN try_strptime(time_text || ' ' || utc_offset, '%d/%b/%Y:%H:%M:%S %z') END AS ts
  FROM f
), parsed AS (
  SELECT *,
         CASE WHEN ts IS NOT NULL THEN try_strptime(time_text, '%d/%b/%Y:%H:%M:%S') END AS local_ts,
         (n_fields = 10 AND ts IS NOT NULL AND status IS NOT NULL) AS well_formed
  FROM g
)
"""

# Running lines per client address over the messages.
STREAM_CLIENT_COUNTS = PARSED_MESSAGES + "SELECT client AS ip, count(*) AS count FROM parsed GROUP BY 1"

# Running well-formed messages per method.
STREAM_METHOD_COUNTS = PARSED_MESSAGES + """
SELECT method AS method_name, count(*) AS count FROM parsed WHERE well_formed GROUP BY 1
"""

# Running well-formed messages per status.
STREAM_STATUS_COUNTS = PARSED_MESSAGES + """
SELECT status AS status_code, count(*) AS count FROM parsed WHERE well_formed GROUP BY 1
"""

# Well-formed messages per event-time minute.
STREAM_PV_PER_MINUTE = PARSED_MESSAGES + """
SELECT to_timestamp(floor(epoch(ts) / 60) * 60) AS window_start,
       to_timestamp(floor(epoch(ts) / 60) * 60 + 60) AS window_end,
       count(*) AS pv
FROM parsed WHERE well_formed GROUP BY 1, 2
"""

# Messages per province of the range holding their client address.
STREAM_PV_BY_PROVINCE = PARSED_MESSAGES + r"""
, nums AS (
  SELECT client,
         CASE WHEN regexp_full_match(client, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
               AND CAST(split_part(client, '.', 1) AS BIGINT) <= 255
               AND CAST(split_part(client, '.', 2) AS BIGINT) <= 255
               AND CAST(split_part(client, '.', 3) AS BIGINT) <= 255
               AND CAST(split_part(client, '.', 4) AS BIGINT) <= 255
              THEN CAST(split_part(client, '.', 1) AS BIGINT) * 16777216
                 + CAST(split_part(client, '.', 2) AS BIGINT) * 65536
                 + CAST(split_part(client, '.', 3) AS BIGINT) * 256
                 + CAST(split_part(client, '.', 4) AS BIGINT) END AS ip_num
  FROM parsed
)
SELECT coalesce(r.province, 'XX') AS province, count(*) AS pv
FROM nums n LEFT JOIN ip_ranges r ON n.ip_num BETWEEN r.ip_start AND r.ip_end
GROUP BY 1
"""

# Every message with its parsed fields.
STREAM_INGEST_LOG_MESSAGES = PARSED_MESSAGES + """
SELECT topic, kafka_partition, msg_offset, msg_ts, ip, ident, auth_user, time_text, utc_offset,
       method, resource, protocol, status, bytes, n_fields, ts, local_ts, well_formed
FROM parsed
"""

# Malformed messages with the reason.
STREAM_MALFORMED_QUARANTINE = PARSED_MESSAGES + """
SELECT topic, kafka_partition, msg_offset, msg_ts, value, n_fields,
       CASE WHEN n_fields <> 10 THEN 'field_count' WHEN ts IS NULL THEN 'bad_time'
            ELSE 'bad_status' END AS reason
FROM parsed WHERE NOT well_formed
"""

# Final client, method and status counts of the message stream.
STREAM_COUNTS_TO_DB = PARSED_MESSAGES + """
SELECT 'client' AS kind, client AS key, count(*) AS count FROM parsed GROUP BY 2
UNION ALL
SELECT 'method', method, count(*) FROM parsed WHERE well_formed GROUP BY 2
UNION ALL
SELECT 'status', CAST(status AS VARCHAR), count(*) FROM parsed WHERE well_formed GROUP BY 2
"""

# Requests and clients per user agent of combined-format lines.
USER_AGENT_COUNTS = PARSED_LINES + r"""
, tagged AS (
  SELECT regexp_replace(line, '[ ' || chr(13) || chr(10) || ']+$', '') AS trimmed FROM raw
)
SELECT regexp_extract(trimmed, '"([^"]*)" "([^"]*)"$', 2) AS user_agent, count(*) AS requests,
       count(DISTINCT split_part(trimmed, ' ', 1)) AS clients
FROM tagged WHERE regexp_matches(trimmed, '"([^"]*)" "([^"]*)"$') GROUP BY 1
"""

# Well-formed requests per log server (from the file name) and status.
STATUS_COUNTS_BY_SERVER = PARSED_LINES + r"""
SELECT CASE WHEN regexp_extract(source, '([^/]+)-[0-9]+\.[^/]*$', 1) <> ''
            THEN regexp_extract(source, '([^/]+)-[0-9]+\.[^/]*$', 1)
            ELSE string_split(source, '/')[-1] END AS server,
       status, count(*) AS requests
FROM req GROUP BY 1, 2
"""

LOG_TABLE_FILES_AND_STREAM = PARSED_LINES + """
, m AS (""" + STREAM_INGEST_LOG_MESSAGES + """)
SELECT CAST(local_ts AS DATE) AS log_date, origin, count(*) AS lines, count(*) FILTER (WHERE well_formed) AS requests,
       count(DISTINCT ip) FILTER (WHERE well_formed) AS clients
FROM (SELECT 'file' AS origin, local_ts, well_formed, ip FROM parsed
      UNION ALL SELECT 'stream', local_ts, well_formed, ip FROM m)
GROUP BY ALL
"""

DASHBOARD_ALL_PANELS = PARSED_LINES + """
, r AS (SELECT CAST(log_date AS VARCHAR) AS day, strftime(local_ts, '%Y-%m-%d %H:%M:%S') AS second, req.*, province, isp FROM req JOIN geo USING (ip)),
n AS (
  SELECT day AS period, 'province' AS panel, province AS item, NULL AS detail, count(*) AS pv FROM r GROUP BY ALL
  UNION ALL SELECT day, 'isp', province, isp, count(*) FROM r GROUP BY ALL
  UNION ALL SELECT day, 'hour', second[12:13], NULL, count(*) FROM r GROUP BY ALL
  UNION ALL SELECT day, 'method', method, NULL, count(*) FROM r GROUP BY ALL
  UNION ALL SELECT day, 'status', CAST(status AS VARCHAR), NULL, count(*) FROM r GROUP BY ALL
  UNION ALL SELECT day, 'abnormal', resource, CAST(status AS VARCHAR), count(*) FROM r WHERE status != 200 GROUP BY ALL
  UNION ALL SELECT day, 'resource', resource, NULL, count(*) FROM r GROUP BY ALL
  UNION ALL SELECT second[:7], 'peak', second, NULL, count(*) FROM r GROUP BY ALL
), k AS (SELECT *, row_number() OVER (PARTITION BY period, panel ORDER BY pv DESC, item) AS k FROM n)
SELECT period, panel, item, detail, pv FROM k WHERE panel NOT IN ('resource', 'peak') OR k <= 20
"""
