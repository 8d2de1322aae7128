"""DuckDB statements that state what the order, user and sale jobs return.

They run over views named after the input tables and check the Spark plans
with their default parameters (report date 2024-05-08, enrichment date
2024-05-15).  Each constant is named for what it computes.
"""

from __future__ import annotations

from shopflow.plans.activity_sql import STARTUPS


def _cell(image: str, name: str) -> str:
    """Column ``name`` of a row image as text, NULL when flagged null or absent."""
    cell = f"(list_filter({image}, lambda c: c.name = '{name}'))[1]"
    return f"(CASE WHEN {cell}.is_null THEN NULL ELSE {cell}.value END)"


def _fields(image: str, names) -> str:
    return ", ".join(f"{_cell(image, n)} AS {n}" for n in names)


ORDER_FIELDS = (
    "id",
    "user_id",
    "province_id",
    "consignee",
    "consignee_tel",
    "order_status",
    "payment_way",
    "delivery_address",
    "create_time",
    "total_amount",
)
LINE_FIELDS = ("id", "order_id", "sku_id", "sku_name", "img_url", "order_price", "sku_num")
USER_FIELDS = ("id", "login_name", "nick_name", "user_level", "birthday", "gender")

# Change rows of the shop schema, each (entry_id, pos) once.
CHANGE_ROWS = """
crow AS (
  SELECT DISTINCT entry_id, pos, table_name, op, change_time, r FROM (
    SELECT entry_id, table_name, event_type AS op, execute_time AS change_time,
           generate_subscripts(rows, 1) - 1 AS pos, unnest(rows) AS r
    FROM cdc_entries
    WHERE entry_type = 'ROWDATA' AND schema_name = 'shopdb'
  )
)"""

ORDERS = (
    CHANGE_ROWS
    + f""",
oimg AS (
  SELECT entry_id, pos, change_time, {_fields("r.after", ORDER_FIELDS)}
  FROM crow WHERE table_name = 'order_info' AND op = 'INSERT'
),
olatest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY entry_id DESC, pos DESC) AS rn FROM oimg
  ) WHERE rn = 1
),
orders AS (
  SELECT id, user_id, province_id, consignee,
         CASE WHEN consignee_tel IS NULL THEN NULL ELSE substr(consignee_tel, 1, 4) || '*******' END AS consignee_tel,
         order_status, payment_way, delivery_address, create_time,
         TRY_CAST(total_amount AS DECIMAL(18,2)) AS total_amount,
         CAST(try_strptime(split_part(create_time, ' ', 1), '%Y-%m-%d') AS DATE) AS create_date,
         CASE WHEN split_part(create_time, ' ', 2) <> '' THEN substr(split_part(create_time, ' ', 2), 1, 2) END AS create_hour,
         change_time AS ingest_ts
  FROM olatest
),
limg AS (
  SELECT entry_id, pos, change_time, {_fields("r.after", LINE_FIELDS)}
  FROM crow WHERE table_name = 'order_detail' AND op = 'INSERT'
),
lines AS (
  SELECT id, order_id, sku_id, sku_name, img_url,
         TRY_CAST(order_price AS DECIMAL(18,2)) AS order_price, TRY_CAST(sku_num AS INTEGER) AS sku_num,
         change_time AS ingest_ts
  FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY entry_id DESC, pos DESC) AS rn FROM limg
  ) WHERE rn = 1
),
uchg AS (
  SELECT entry_id, pos, {_fields("r.after", USER_FIELDS)}, op, change_time
  FROM crow WHERE table_name = 'user_info' AND op IN ('INSERT', 'UPDATE')
)"""
)

ORDER_COLS = (
    "id, user_id, province_id, consignee, consignee_tel, order_status, payment_way, delivery_address, "
    "create_time, total_amount, create_date, create_hour, ingest_ts"
)

ORDERS_TYPED_SQL = "WITH " + ORDERS + f"\nSELECT {ORDER_COLS} FROM orders"

LINES_TYPED_SQL = "WITH " + ORDERS + """
SELECT id, order_id, sku_id, sku_name, img_url, order_price, sku_num, ingest_ts FROM lines"""

USER_CHANGES_SQL = "WITH " + ORDERS + """
SELECT entry_id, CAST(pos AS INTEGER) AS pos, id, login_name, nick_name, user_level, birthday, gender, op, change_time
FROM uchg"""

ORDER_CURRENT_STATE_SQL = "WITH " + CHANGE_ROWS + f""",
ochg AS (
  SELECT entry_id, pos, op, change_time,
         CASE WHEN op = 'DELETE' THEN {_cell("r.before", "id")} ELSE {_cell("r.after", "id")} END AS id,
         {_fields("r.after", ("user_id", "order_status", "operate_time", "province_id", "total_amount"))}
  FROM crow WHERE table_name = 'order_info' AND op IN ('INSERT', 'UPDATE', 'DELETE')
),
last AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY entry_id DESC, pos DESC) AS rn,
         count(*) OVER (PARTITION BY id) AS changes
  FROM ochg
)
SELECT id, user_id, order_status, operate_time, province_id, TRY_CAST(total_amount AS DECIMAL(18,2)) AS total_amount,
       CAST(changes AS BIGINT) AS changes, change_time AS last_change_time
FROM last WHERE rn = 1 AND op <> 'DELETE'"""

GMV_TOTAL_SQL = "WITH " + ORDERS + """
SELECT DATE '2024-05-08' AS dt, CAST(sum(total_amount) FILTER (WHERE create_date = DATE '2024-05-08') AS DECIMAL(28,2)) AS order_amount
FROM orders"""

GMV_HOURLY_SQL = "WITH " + ORDERS + """
SELECT create_hour, CAST(sum(total_amount) AS DECIMAL(28,2)) AS order_amount
FROM orders WHERE create_date = DATE '2024-05-08' GROUP BY create_hour"""

GMV_HOUR_COMPARISON_SQL = "WITH " + ORDERS + """,
hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour FROM range(24) t(h)),
s AS (
  SELECT create_hour,
         sum(total_amount) FILTER (WHERE create_date = DATE '2024-05-08') AS today,
         sum(total_amount) FILTER (WHERE create_date = DATE '2024-05-07') AS yesterday
  FROM orders GROUP BY create_hour
)
SELECT hours.hour, CAST(coalesce(s.today, 0) AS DECIMAL(28,2)) AS today, CAST(coalesce(s.yesterday, 0) AS DECIMAL(28,2)) AS yesterday
FROM hours LEFT JOIN s ON s.create_hour = hours.hour"""

SALES_BY_PROVINCE_SQL = "WITH " + ORDERS + """,
day AS (SELECT * FROM orders WHERE create_date = DATE '2024-05-08'),
tagged AS (
  SELECT p.id AS province_id, day.total_amount, 1 AS one
  FROM day LEFT JOIN provinces p ON day.province_id = CAST(p.id AS VARCHAR)
),
areas AS (SELECT id AS province_id, name FROM provinces UNION ALL SELECT NULL, NULL)
SELECT a.province_id, a.name,
       CAST(count(t.one) AS BIGINT) AS order_count,
       CAST(coalesce(sum(t.total_amount), 0) AS DECIMAL(28,2)) AS order_amount
FROM areas a LEFT JOIN tagged t ON t.province_id IS NOT DISTINCT FROM a.province_id
GROUP BY a.province_id, a.name"""

REALTIME_TOTALS_SQL = "WITH " + STARTUPS + ", " + ORDERS + """,
firstday AS (SELECT mid, min(log_date) AS d FROM dev GROUP BY mid)
SELECT 1 AS pos, 'dau' AS id, '新增日活' AS name,
       CAST((SELECT count(DISTINCT mid) FROM dev WHERE log_date = DATE '2024-05-08') AS DOUBLE) AS value
UNION ALL
SELECT 2, 'new_mid', '新增设备', CAST((SELECT count(*) FROM firstday WHERE d = DATE '2024-05-08') AS DOUBLE)
UNION ALL
SELECT 3, 'order_amount', '新增交易额',
       CAST((SELECT sum(total_amount) FROM orders WHERE create_date = DATE '2024-05-08') AS DOUBLE)"""

TOP_SKUS_SQL = "WITH " + ORDERS + """,
q AS (
  SELECT o.create_date AS dt, l.sku_id, sum(l.sku_num) AS quantity
  FROM lines l JOIN orders o ON l.order_id = o.id
  WHERE l.sku_num IS NOT NULL GROUP BY o.create_date, l.sku_id
),
r AS (SELECT *, row_number() OVER (PARTITION BY dt ORDER BY quantity DESC, sku_id) AS rank FROM q)
SELECT dt, CAST(rank AS INTEGER) AS rank, sku_id, CAST(quantity AS BIGINT) AS quantity FROM r WHERE rank <= 10"""

FULL_OUTER = """,
pairs AS (
  SELECT o.id AS order_id, l.id AS line_id, l.order_id AS line_order_id, o.order_status, l.sku_id,
         o.create_time, o.user_id, o.create_date, l.sku_name, l.order_price
  FROM orders o FULL OUTER JOIN lines l ON o.id = l.order_id
),
projected AS (
  SELECT line_id AS order_detail_id, coalesce(order_id, line_order_id) AS order_id, order_status, create_time,
         user_id, sku_id, sku_name,
         CAST(CASE WHEN line_id IS NULL THEN 0 ELSE order_price END AS DECIMAL(18,2)) AS sku_price,
         create_date AS dt, order_id AS _oid
  FROM pairs
)"""

ORDER_LINE_FULL_OUTER_SQL = "WITH " + ORDERS + FULL_OUTER + """
SELECT order_id, line_id, line_order_id, order_status, sku_id FROM pairs"""

SALE_DETAIL_PROJECT_SQL = "WITH " + ORDERS + FULL_OUTER + """
SELECT order_detail_id, order_id, order_status, create_time, user_id, sku_id, sku_name, sku_price, dt FROM projected"""

INTERVAL_PAIRS = """,
ipairs AS (
  SELECT o.id AS order_id, l.id AS line_id, o.ingest_ts AS order_ingest_ts, l.ingest_ts AS line_ingest_ts,
         o.order_status, o.create_time, o.user_id, o.create_date AS dt, l.sku_id, l.sku_name, l.order_price AS sku_price
  FROM orders o JOIN lines l ON o.id = l.order_id
   AND l.ingest_ts BETWEEN o.ingest_ts - INTERVAL 100 SECOND AND o.ingest_ts + INTERVAL 100 SECOND
)"""

ORDER_LINE_INTERVAL_JOIN_SQL = "WITH " + ORDERS + INTERVAL_PAIRS + """
SELECT order_id, line_id, order_ingest_ts, line_ingest_ts FROM ipairs"""

ORDERS_WITH_LINES_SQL = "WITH " + ORDERS + """
SELECT id, create_date, total_amount FROM orders o WHERE EXISTS (SELECT 1 FROM lines l WHERE l.order_id = o.id)"""

LATEST_USERS = """,
ulatest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY entry_id DESC, pos DESC) AS rn FROM uchg WHERE id IS NOT NULL
  ) WHERE rn = 1
),
resolved AS (
  SELECT coalesce(s.id, CAST(p.id AS VARCHAR)) AS id,
         CASE WHEN s.id IS NOT NULL THEN s.gender ELSE p.gender END AS gender,
         CASE WHEN s.id IS NOT NULL THEN s.user_level ELSE p.user_level END AS user_level,
         CASE WHEN s.id IS NOT NULL THEN CAST(try_strptime(s.birthday, '%Y-%m-%d') AS DATE) ELSE p.birthday END AS birthday,
         CASE WHEN s.id IS NOT NULL THEN 'stream' ELSE 'snapshot' END AS source
  FROM ulatest s FULL OUTER JOIN user_snapshot p ON s.id = CAST(p.id AS VARCHAR)
)"""

USER_LATEST_STATE_SQL = "WITH " + ORDERS + LATEST_USERS + """
SELECT id, login_name, nick_name, user_level, birthday, gender, change_time FROM ulatest"""

USER_DIMENSION_SQL = "WITH " + ORDERS + LATEST_USERS + """
SELECT id, gender, user_level, birthday, source FROM resolved"""

SALE_USER_ENRICH_SQL = "WITH " + ORDERS + FULL_OUTER + LATEST_USERS + """
SELECT p.order_detail_id, p.order_id, p.order_status, p.create_time, p.user_id, p.sku_id, p.sku_name, p.sku_price,
       u.gender AS user_gender,
       CAST(floor(date_diff('day', u.birthday, DATE '2024-05-15') / 365) AS INTEGER) AS user_age,
       u.user_level, p.dt
FROM projected p LEFT JOIN resolved u ON p.user_id = u.id
WHERE p.order_detail_id IS NOT NULL AND p._oid IS NOT NULL"""

SALE_ROWS = INTERVAL_PAIRS + """,
jp AS (SELECT *, greatest(order_ingest_ts, line_ingest_ts) AS join_ts FROM ipairs),
state_at_join AS (
  SELECT jp.line_id, u.gender, u.user_level, CAST(try_strptime(u.birthday, '%Y-%m-%d') AS DATE) AS birthday,
         row_number() OVER (PARTITION BY jp.line_id ORDER BY u.entry_id DESC, u.pos DESC) AS rn
  FROM jp JOIN uchg u ON u.id = jp.user_id AND u.change_time <= jp.join_ts
),
sale_rows AS (
  SELECT jp.line_id AS order_detail_id, jp.order_id, jp.order_status, jp.create_time, jp.user_id, jp.sku_id,
         jp.sku_name, jp.sku_price,
         CASE WHEN a.line_id IS NOT NULL THEN a.gender ELSE p.gender END AS user_gender,
         CAST(floor(date_diff('day',
              CASE WHEN a.line_id IS NOT NULL THEN a.birthday ELSE p.birthday END, jp.dt) / 365) AS INTEGER) AS user_age,
         CASE WHEN a.line_id IS NOT NULL THEN a.user_level ELSE p.user_level END AS user_level,
         jp.dt
  FROM jp
  LEFT JOIN (SELECT * FROM state_at_join WHERE rn = 1) a ON a.line_id = jp.line_id
  LEFT JOIN user_snapshot p ON jp.user_id = CAST(p.id AS VARCHAR)
)"""

SALE_DETAIL_ROWS_SQL = "WITH " + ORDERS + SALE_ROWS + """
SELECT * FROM sale_rows"""

BUYER_DEMOGRAPHICS_SQL = "WITH " + ORDERS + SALE_ROWS + """,
banded AS (
  SELECT dt, CASE WHEN user_gender IN ('M', 'F') THEN user_gender ELSE 'unknown' END AS gender,
         CASE WHEN user_age IS NULL THEN 'unknown' WHEN user_age < 20 THEN 'under_20'
              WHEN user_age < 30 THEN '20_29' ELSE '30_plus' END AS age_band,
         user_id, sku_price
  FROM sale_rows
)
SELECT dt, gender, age_band, CAST(count(DISTINCT user_id) AS BIGINT) AS buyers, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(sku_price) AS DECIMAL(28,2)) AS amount
FROM banded GROUP BY dt, gender, age_band"""

SALE_DOCUMENTS_SQL = "WITH " + ORDERS + FULL_OUTER + """
SELECT order_detail_id AS doc_id, order_id, order_status, sku_name, sku_price, dt FROM projected
UNION ALL
SELECT order_detail_id, order_id, order_status, sku_name, sku_price, dt FROM projected WHERE order_detail_id IS NULL"""

STATEMENTS = {
    "order_parse_mask": ORDERS_TYPED_SQL,
    "order_batch_upsert": ORDERS_TYPED_SQL,
    "order_detail_parse": LINES_TYPED_SQL,
    "user_change_parse": USER_CHANGES_SQL,
    "gmv_total": GMV_TOTAL_SQL,
    "gmv_hourly": GMV_HOURLY_SQL,
    "gmv_hour_comparison": GMV_HOUR_COMPARISON_SQL,
    "sales_by_province": SALES_BY_PROVINCE_SQL,
    "realtime_totals": REALTIME_TOTALS_SQL,
    "approx_top_skus": TOP_SKUS_SQL,
    "order_line_full_outer": ORDER_LINE_FULL_OUTER_SQL,
    "sale_detail_project": SALE_DETAIL_PROJECT_SQL,
    "order_line_interval_join": ORDER_LINE_INTERVAL_JOIN_SQL,
    "orders_with_lines": ORDERS_WITH_LINES_SQL,
    "user_latest_state": USER_LATEST_STATE_SQL,
    "user_dimension_resolve": USER_DIMENSION_SQL,
    "sale_user_enrich": SALE_USER_ENRICH_SQL,
    "daily_buyer_demographics": BUYER_DEMOGRAPHICS_SQL,
    "sale_document_upsert": SALE_DOCUMENTS_SQL,
}
