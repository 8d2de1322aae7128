"""DuckDB statements that state what the log and active-device jobs return.

They run over views named after the input tables and serve as independent
checks of the Spark plans with their default parameters (report date
2024-05-08).  Each constant is named for what it computes.
"""

from __future__ import annotations

# Distinct messages, their receive time in epoch ms and whether the trimmed body is one JSON object.
MESSAGES = """
msg AS (
  SELECT DISTINCT seq, received_at, body FROM app_logs
),
parsed AS (
  SELECT seq, body, received_at, epoch_us(received_at) // 1000 AS ts, trim(body) AS b,
         coalesce(try(json_valid(trim(body))), false)
           AND coalesce(try(json_type(trim(body))) = 'OBJECT', false) AS valid
  FROM msg
),
valid AS (
  SELECT seq, ts, b,
         DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS log_date,
         lpad(CAST(CAST(floor((ts % 86400000) / 3600000) AS INTEGER) AS VARCHAR), 2, '0') AS log_hour,
         json_extract_string(b, '$.type') AS type
  FROM parsed WHERE valid
)"""

STARTUPS = (
    MESSAGES
    + """,
startups AS (
  SELECT seq, json_extract_string(b, '$.mid') AS mid, json_extract_string(b, '$.uid') AS uid,
         json_extract_string(b, '$.appid') AS appid, json_extract_string(b, '$.area') AS area,
         json_extract_string(b, '$.os') AS os, json_extract_string(b, '$.ch') AS ch,
         json_extract_string(b, '$.vs') AS vs, ts, log_date, log_hour
  FROM valid WHERE type = 'startup'
),
dev AS (
  SELECT * FROM startups WHERE mid IS NOT NULL AND length(mid) > 0
)"""
)

EVENTS = (
    MESSAGES
    + """,
events AS (
  SELECT seq, json_extract_string(b, '$.mid') AS mid, json_extract_string(b, '$.uid') AS uid,
         json_extract_string(b, '$.appid') AS appid, json_extract_string(b, '$.area') AS area,
         json_extract_string(b, '$.os') AS os, type, json_extract_string(b, '$.evid') AS evid,
         json_extract_string(b, '$.pgid') AS pgid, json_extract_string(b, '$.npgid') AS npgid,
         json_extract_string(b, '$.itemid') AS itemid, ts, log_date, log_hour
  FROM valid WHERE type IS NULL OR type <> 'startup'
),
ev AS (
  SELECT * FROM events WHERE mid IS NOT NULL AND length(mid) > 0
)"""
)

FIRST_LAUNCHES = """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY mid, log_date ORDER BY ts, seq) AS rn FROM dev
),
firsts AS (SELECT * FROM ranked WHERE rn = 1)"""

STARTUP_LOG_PARSE_SQL = "WITH " + STARTUPS + """
SELECT seq, mid, uid, appid, area, os, ch, vs, ts, log_date, log_hour FROM dev"""

EVENT_LOG_PARSE_SQL = "WITH " + EVENTS + """
SELECT seq, mid, uid, appid, area, os, type, evid, pgid, npgid, itemid, ts, log_date, log_hour FROM ev"""

LOG_REJECT_COUNTS_SQL = "WITH " + MESSAGES + """,
reasons AS (
  SELECT seq,
         DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS dt,
         CASE WHEN NOT valid THEN 'not_json'
              WHEN (CASE WHEN valid THEN json_extract_string(b, '$.mid') END) IS NULL
                   OR length(CASE WHEN valid THEN json_extract_string(b, '$.mid') END) = 0 THEN 'no_device'
         END AS reason
  FROM parsed
)
SELECT dt, reason, CAST(count(DISTINCT seq) AS BIGINT) AS n FROM reasons WHERE reason IS NOT NULL GROUP BY dt, reason"""

FIRST_LAUNCH_PER_DAY_SQL = "WITH " + STARTUPS + FIRST_LAUNCHES + """
SELECT mid, log_date, log_hour, uid, os, vs, ts, seq FROM firsts"""

DEVICE_DAY_TABLE_SQL = "WITH " + STARTUPS + FIRST_LAUNCHES + """
SELECT mid, log_date, uid, appid, area, os, ch, vs, log_hour, ts FROM firsts"""

DAY_PARTITION_SQL = "WITH " + STARTUPS + FIRST_LAUNCHES + """
SELECT mid, log_date, uid, appid, area, os, ch, vs, log_hour, ts FROM firsts WHERE log_date = DATE '2024-05-08'"""

SEEN_DEVICES_SQL = "WITH " + STARTUPS + """
SELECT DISTINCT log_date, mid FROM dev"""

DAU_TOTAL_SQL = "WITH " + STARTUPS + """
SELECT DATE '2024-05-08' AS dt, CAST(count(DISTINCT mid) AS BIGINT) AS dau FROM dev WHERE log_date = DATE '2024-05-08'"""

DAU_HOURLY_SQL = "WITH " + STARTUPS + FIRST_LAUNCHES + """
SELECT log_hour, CAST(count(*) AS BIGINT) AS n FROM firsts WHERE log_date = DATE '2024-05-08' GROUP BY log_hour"""

DAU_HOURLY_ALL_DAYS_SQL = "WITH " + STARTUPS + FIRST_LAUNCHES + """
SELECT log_date, log_hour, CAST(count(*) AS BIGINT) AS devices FROM firsts GROUP BY log_date, log_hour"""

NEW_DEVICES_SQL = "WITH " + STARTUPS + """,
firstday AS (SELECT mid, min(log_date) AS d FROM dev GROUP BY mid)
SELECT DATE '2024-05-08' AS dt, CAST(count(*) FILTER (WHERE d = DATE '2024-05-08') AS BIGINT) AS new_mid FROM firstday"""

DEVICE_FIRST_SEEN_SQL = "WITH " + STARTUPS + """,
r AS (SELECT *, row_number() OVER (PARTITION BY mid ORDER BY ts, seq) AS rn FROM dev),
agg AS (SELECT mid, count(DISTINCT log_date) AS launch_days, count(DISTINCT seq) AS launches FROM dev GROUP BY mid)
SELECT r.mid, r.ts AS first_ts, r.seq AS first_seq,
       DATE '1970-01-01' + CAST(floor(r.ts / 86400000) AS INTEGER) AS first_date,
       CAST(agg.launch_days AS BIGINT) AS launch_days, CAST(agg.launches AS BIGINT) AS launches
FROM r JOIN agg USING (mid) WHERE r.rn = 1"""

DAU_HOUR_COMPARISON_SQL = "WITH " + STARTUPS + FIRST_LAUNCHES + """,
hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour FROM range(24) t(h)),
c AS (
  SELECT log_hour,
         count(*) FILTER (WHERE log_date = DATE '2024-05-07') AS yesterday,
         count(*) FILTER (WHERE log_date = DATE '2024-05-08') AS today
  FROM firsts GROUP BY log_hour
)
SELECT hours.hour, CAST(coalesce(c.yesterday, 0) AS BIGINT) AS yesterday, CAST(coalesce(c.today, 0) AS BIGINT) AS today
FROM hours LEFT JOIN c ON c.log_hour = hours.hour"""

UNSEEN_DEVICES_SQL = "WITH " + STARTUPS + """,
cut AS (SELECT floor((min(seq) + max(seq)) / 2) AS c FROM dev),
earlier AS (SELECT DISTINCT mid, log_date FROM dev, cut WHERE seq <= c)
SELECT d.seq, d.mid, d.log_date, d.ts FROM dev d, cut
WHERE d.seq > cut.c AND NOT EXISTS (SELECT 1 FROM earlier e WHERE e.mid = d.mid AND e.log_date = d.log_date)"""

DEVICE_RETENTION_SQL = "WITH " + STARTUPS + """,
days AS (SELECT DISTINCT mid, log_date FROM dev),
firsts AS (SELECT mid, min(log_date) AS first_date FROM days GROUP BY mid),
aged AS (SELECT f.first_date, date_diff('day', f.first_date, d.log_date) AS age FROM days d JOIN firsts f USING (mid)),
c AS (
  SELECT first_date, count(*) FILTER (WHERE age = 0) AS n, count(*) FILTER (WHERE age = 1) AS d1,
         count(*) FILTER (WHERE age = 3) AS d3, count(*) FILTER (WHERE age = 7) AS d7
  FROM aged GROUP BY first_date
),
known AS (
  SELECT first_date, n, CASE WHEN first_date + 1 <= last_day THEN d1 END AS d1,
         CASE WHEN first_date + 3 <= last_day THEN d3 END AS d3, CASE WHEN first_date + 7 <= last_day THEN d7 END AS d7
  FROM c, (SELECT max(log_date) AS last_day FROM days)
)
SELECT first_date, CAST(n AS BIGINT) AS new_devices, CAST(d1 AS BIGINT) AS day_1, CAST(d3 AS BIGINT) AS day_3,
       CAST(d7 AS BIGINT) AS day_7, round(d1 / n, 4) AS rate_1, round(d3 / n, 4) AS rate_3, round(d7 / n, 4) AS rate_7
FROM known"""

STATEMENTS = {
    "startup_log_parse": STARTUP_LOG_PARSE_SQL,
    "event_log_parse": EVENT_LOG_PARSE_SQL,
    "daily_partition_scan": DAY_PARTITION_SQL,
}
