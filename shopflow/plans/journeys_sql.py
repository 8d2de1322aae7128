"""DuckDB statements that state what the journey and history jobs return, by plain windows and joins."""

from __future__ import annotations

from shopflow.plans.activity_sql import EVENTS, MESSAGES, STARTUPS
from shopflow.plans.alerts_sql import THROTTLED_ALERTS_SQL
from shopflow.plans.orders_sql import CHANGE_ROWS, ORDER_CURRENT_STATE_SQL, ORDERS, _cell, _fields

RECORDS = """,
rec AS (
  SELECT * FROM (
    SELECT seq, ts, log_date, coalesce(type = 'startup', false) AS launch, json_extract_string(b, '$.mid') AS mid,
           json_extract_string(b, '$.uid') AS uid, json_extract_string(b, '$.evid') AS evid
    FROM valid
  ) WHERE length(mid) > 0
)"""

DEVICE_SESSIONS_SQL = "WITH " + MESSAGES + RECORDS + """,
gaps AS (
  SELECT *, coalesce(ts - lag(ts) OVER w > 1800000, true) AS begins FROM rec WINDOW w AS (PARTITION BY mid ORDER BY ts, seq)
),
numbered AS (
  SELECT *, count(*) FILTER (begins) OVER (PARTITION BY mid ORDER BY ts, seq) AS session FROM gaps
)
SELECT mid, min(ts), max(ts), arg_min(log_date, ts), count(*) FILTER (launch), count(*) FILTER (NOT launch), count(DISTINCT uid),
       count(*) FILTER (NOT launch AND evid = 'clickItem'), count(*) FILTER (NOT launch AND evid = 'addCart'),
       count(*) FILTER (NOT launch AND evid = 'coupon')
FROM numbered GROUP BY mid, session"""

PURCHASE_FUNNEL_SQL = "WITH " + MESSAGES + RECORDS + ", " + ORDERS + """,
placed AS (
  SELECT user_id AS uid, epoch_ms(try_strptime(create_time, '%Y-%m-%d %H:%M:%S')) AS ts FROM orders
),
launches AS (SELECT uid, log_date, min(ts) AS ts FROM rec WHERE launch AND uid IS NOT NULL GROUP BY ALL),
views AS (
  SELECT l.uid, l.log_date, min(r.ts) AS ts FROM launches l JOIN rec r
  ON r.uid = l.uid AND r.log_date = l.log_date AND NOT r.launch AND r.evid = 'clickItem' AND r.ts >= l.ts GROUP BY ALL
),
carts AS (
  SELECT v.uid, v.log_date, min(r.ts) AS ts FROM views v JOIN rec r
  ON r.uid = v.uid AND r.log_date = v.log_date AND NOT r.launch AND r.evid = 'addCart' AND r.ts >= v.ts GROUP BY ALL
),
bought AS (
  SELECT DISTINCT c.uid, c.log_date FROM carts c JOIN placed p
  ON p.uid = c.uid AND p.ts >= c.ts AND p.ts // 86400000 = epoch_ms(c.log_date) // 86400000
)
SELECT log_date, count(*), count(v.uid), count(c.uid), count(b.uid)
FROM launches l LEFT JOIN views v USING (uid, log_date) LEFT JOIN carts c USING (uid, log_date) LEFT JOIN bought b USING (uid, log_date)
GROUP BY log_date"""

CHANNEL_SALES_SQL = "WITH " + STARTUPS + ", " + ORDERS + """,
placed AS (
  SELECT id, user_id, create_date, total_amount, epoch_ms(try_strptime(create_time, '%Y-%m-%d %H:%M:%S')) AS at
  FROM orders WHERE create_date IS NOT NULL
),
ranked AS (
  SELECT p.*, d.ch, row_number() OVER (PARTITION BY p.id ORDER BY d.ts DESC, d.seq DESC) AS rn
  FROM placed p LEFT JOIN dev d ON d.uid = p.user_id AND d.ts BETWEEN p.at - 86400000 AND p.at
)
SELECT create_date, ch, count(*), count(DISTINCT user_id), coalesce(sum(total_amount), 0) FROM ranked WHERE rn = 1 GROUP BY ALL"""

USER_COLUMNS = ("login_name", "nick_name", "user_level", "birthday", "gender")

USER_HISTORY_SQL = "WITH " + CHANGE_ROWS + f""",
states AS (
  SELECT CASE WHEN op = 'DELETE' THEN {_cell("r.before", "id")} ELSE {_cell("r.after", "id")} END AS id, entry_id, pos,
         change_time AS valid_from, op, {_fields("r.after", USER_COLUMNS)}
  FROM crow WHERE table_name = 'user_info' AND op IN ('INSERT', 'UPDATE', 'DELETE')
  UNION ALL
  SELECT CAST(id AS VARCHAR), -1, 0, TIMESTAMP '2024-05-01 00:00:00', 'SNAPSHOT', login_name, nick_name, user_level, CAST(birthday AS VARCHAR), gender
  FROM user_snapshot
),
ended AS (
  SELECT *, min(valid_from) OVER (PARTITION BY id ORDER BY entry_id, pos ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS valid_to
  FROM states WHERE id IS NOT NULL
)
SELECT id, valid_from, valid_to, login_name, nick_name, user_level,
       CASE WHEN regexp_full_match(birthday, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST(birthday AS DATE) END, gender
FROM ended WHERE op <> 'DELETE' AND (valid_to IS NULL OR valid_to > valid_from)"""

ORDER_FULFILMENT_SQL = "WITH " + ORDERS + f""",
reached AS (
  SELECT {_cell("r.after", "id")} AS id, {_cell("r.after", "order_status")} AS status, min(change_time) AS at
  FROM crow WHERE table_name = 'order_info' AND op <> 'DELETE' GROUP BY ALL
),
timed AS (
  SELECT o.create_date, p.at AS paid, s.at AS shipped, c.at AS cancelled,
         floor(epoch(p.at) - epoch(try_strptime(o.create_time, '%Y-%m-%d %H:%M:%S'))) AS pay, floor(epoch(s.at) - epoch(p.at)) AS ship
  FROM orders o
  LEFT JOIN reached p ON p.id = o.id AND p.status = 'PAID'
  LEFT JOIN reached s ON s.id = o.id AND s.status = 'SHIPPED'
  LEFT JOIN reached c ON c.id = o.id AND c.status = 'CANCELLED'
  WHERE o.create_date IS NOT NULL
),
sorted AS (
  SELECT create_date, count(*) AS orders, count(paid) AS paid, count(shipped) AS shipped, count(cancelled) AS cancelled,
         list_sort(list(pay) FILTER (pay IS NOT NULL)) AS pays, list_sort(list(ship) FILTER (ship IS NOT NULL)) AS ships
  FROM timed GROUP BY create_date
)
SELECT create_date, orders, paid, shipped, cancelled, CAST(pays[(len(pays) + 1) // 2] AS BIGINT), CAST(ships[(len(ships) + 1) // 2] AS BIGINT) FROM sorted"""

SKU_BOUGHT_TOGETHER_SQL = "WITH " + ORDERS + """,
held AS (SELECT DISTINCT order_id, sku_id FROM lines WHERE order_id IS NOT NULL AND sku_id IS NOT NULL),
alone AS (SELECT sku_id, count(*) AS n FROM held GROUP BY sku_id),
pairs AS (
  SELECT a.sku_id, b.sku_id AS companion_id, count(*) AS n FROM held a JOIN held b ON a.order_id = b.order_id AND a.sku_id <> b.sku_id GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY n DESC, companion_id) AS rank FROM pairs)
SELECT r.sku_id, rank, companion_id, r.n, r.n * (SELECT count(DISTINCT order_id) FROM held) / (a.n * b.n)
FROM ranked r JOIN alone a ON a.sku_id = r.sku_id JOIN alone b ON b.sku_id = r.companion_id WHERE rank <= 10"""

PAYMENTS = f""",
payments AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY entry_id DESC, pos DESC) AS rn FROM (
      SELECT entry_id, pos, {_fields("r.after", ("id", "order_id", "total_amount", "payment_time"))}
      FROM crow WHERE table_name = 'payment_info' AND op = 'INSERT'
    )
  ) WHERE rn = 1
)"""

UNPAID_ORDERS_SQL = "WITH " + CHANGE_ROWS + PAYMENTS + f""",
due AS (
  SELECT id, arg_max(o, (entry_id, pos)) AS o FROM (
    SELECT {_cell("r.after", "id")} AS id, entry_id, pos, {{'user_id': {_cell("r.after", "user_id")}, 'amount': {_cell("r.after", "total_amount")},
           'expires': try_strptime({_cell("r.after", "expire_time")}, '%Y-%m-%d %H:%M:%S')}} AS o
    FROM crow WHERE table_name = 'order_info' AND op = 'INSERT'
  ) GROUP BY id
),
paid AS (SELECT order_id, min(try_strptime(payment_time, '%Y-%m-%d %H:%M:%S')) AS paid_time FROM payments GROUP BY order_id)
SELECT id, o.user_id, TRY_CAST(o.amount AS DECIMAL(18, 2)), o.expires, paid_time FROM due LEFT JOIN paid ON order_id = id
WHERE o.expires < (SELECT max(execute_time) FROM cdc_entries) AND (paid_time IS NULL OR paid_time > o.expires)"""

PAYMENT_RECONCILIATION_SQL = "WITH current AS (" + ORDER_CURRENT_STATE_SQL + "), " + CHANGE_ROWS + PAYMENTS + """,
paid AS (
  SELECT order_id, count(*) AS n, sum(TRY_CAST(total_amount AS DECIMAL(18, 2))) AS amount FROM payments WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT coalesce(c.id, p.order_id), order_status, c.total_amount, coalesce(n, 0), amount,
       CASE WHEN c.changes IS NULL THEN 'no_order'
            WHEN order_status IN ('PAID', 'SHIPPED') AND n IS NULL THEN 'not_paid'
            WHEN n IS NOT NULL AND (order_status IS NULL OR order_status NOT IN ('PAID', 'SHIPPED')) THEN 'not_due'
            WHEN n IS NOT NULL AND amount IS DISTINCT FROM c.total_amount THEN 'amount_differs' ELSE 'ok' END
FROM current c FULL JOIN paid p ON c.id = p.order_id"""

ORDER_BACKLOG_SQL = "WITH " + CHANGE_ROWS + f""",
changes AS (
  SELECT entry_id, pos, op, change_time, {_cell("r.after", "order_status")} AS status, TRY_CAST({_cell("r.after", "total_amount")} AS DECIMAL(18, 2)) AS amount,
         CASE WHEN op = 'DELETE' THEN {_cell("r.before", "id")} ELSE {_cell("r.after", "id")} END AS id
  FROM crow WHERE table_name = 'order_info' AND op IN ('INSERT', 'UPDATE', 'DELETE')
),
days AS (SELECT CAST(unnest(generate_series(min(change_time)::DATE, max(change_time)::DATE, INTERVAL 1 DAY)) AS DATE) AS dt FROM changes),
known AS (
  SELECT dt, status, amount, op, row_number() OVER (PARTITION BY dt, id ORDER BY entry_id DESC, pos DESC) AS rn
  FROM days JOIN changes ON change_time < dt + INTERVAL 1 DAY
)
SELECT dt, status, count(*), coalesce(sum(amount), 0) FROM known WHERE rn = 1 AND op <> 'DELETE' GROUP BY dt, status"""

_VALUES = "list_transform(list_filter({}, lambda c: c.name = n), lambda c: CASE WHEN NOT c.is_null THEN c.value END)"

FEED_BREAKS_SQL = "WITH " + CHANGE_ROWS + f""",
changes AS (
  SELECT entry_id, pos, table_name, op, coalesce(r.before, []) AS before, coalesce(r.after, []) AS after,
         CASE WHEN op = 'INSERT' THEN {_cell("r.after", "id")} ELSE {_cell("r.before", "id")} END AS id
  FROM crow WHERE op IN ('INSERT', 'UPDATE', 'DELETE') AND table_name IS NOT NULL
),
followed AS (
  SELECT *, lag(entry_id) OVER w AS last_id, lag(op) OVER w AS last_op, lag(after) OVER w AS last_after
  FROM changes WHERE id IS NOT NULL WINDOW w AS (PARTITION BY table_name, id ORDER BY entry_id, pos)
),
compared AS (
  SELECT *, list_sort(list_filter(list_distinct(list_transform(list_concat(before, last_after), lambda c: c.name)),
                                  lambda n: {_VALUES.format("before")} IS DISTINCT FROM {_VALUES.format("last_after")})) AS differing
  FROM followed WHERE last_id IS NOT NULL
),
judged AS (
  SELECT *, CASE WHEN op = 'INSERT' AND last_op <> 'DELETE' THEN 'exists' WHEN op <> 'INSERT' AND last_op = 'DELETE' THEN 'deleted'
                 WHEN len(differing) > 0 THEN 'differs' END AS reason
  FROM compared
)
SELECT entry_id, pos, table_name, id, last_id, reason, CASE WHEN reason = 'differs' THEN differing ELSE [] END FROM judged WHERE reason IS NOT NULL"""

BUYER_SEGMENTS_SQL = "WITH current AS (" + ORDER_CURRENT_STATE_SQL + "), " + ORDERS + """,
buyers AS (
  SELECT c.user_id, count(*) AS orders, coalesce(sum(c.total_amount), 0) AS amount, DATE '2024-05-15' - max(o.create_date) AS days_since
  FROM current c JOIN orders o ON o.id = c.id
  WHERE c.order_status IN ('PAID', 'SHIPPED') AND c.user_id IS NOT NULL AND o.create_date <= DATE '2024-05-15' GROUP BY c.user_id
)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY days_since DESC) - 1) // count(*) OVER (), 1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER (),
       1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER ()
FROM buyers"""

COUPON_PAYBACK_SQL = "WITH alerts AS (" + THROTTLED_ALERTS_SQL + "), " + EVENTS + ", " + ORDERS + """,
caught AS (SELECT DISTINCT log_date, unnest(uids) AS uid FROM alerts),
claims AS (
  SELECT e.seq, e.ts, e.uid, e.log_date, c.uid IS NOT NULL AS flagged
  FROM ev e LEFT JOIN caught c ON c.uid = e.uid AND c.log_date = e.log_date WHERE e.evid = 'coupon' AND e.uid IS NOT NULL
),
placed AS (SELECT id, user_id, total_amount, epoch_ms(try_strptime(create_time, '%Y-%m-%d %H:%M:%S')) AS at FROM orders),
credited AS (
  SELECT * FROM (
    SELECT p.*, c.log_date, c.flagged, row_number() OVER (PARTITION BY p.id ORDER BY c.ts DESC, c.seq DESC) AS rn
    FROM placed p JOIN claims c ON c.uid = p.user_id AND c.ts BETWEEN p.at - 86400000 AND p.at
  ) WHERE rn = 1
),
sales AS (SELECT log_date, flagged, count(*) AS orders, count(DISTINCT user_id) AS buyers, sum(total_amount) AS amount FROM credited GROUP BY ALL),
counts AS (SELECT log_date, flagged, count(*) AS claims, count(DISTINCT uid) AS accounts FROM claims GROUP BY ALL)
SELECT log_date, flagged, claims, accounts, coalesce(orders, 0), coalesce(buyers, 0), coalesce(amount, 0)
FROM counts LEFT JOIN sales USING (log_date, flagged)"""

ERASED_ORDERS_SQL = "WITH " + ORDERS + f""",
accounts AS (
  SELECT id, arg_max(op, (entry_id, pos)) AS op FROM (
    SELECT entry_id, pos, op, CASE WHEN op = 'DELETE' THEN {_cell("r.before", "id")} ELSE {_cell("r.after", "id")} END AS id
    FROM crow WHERE table_name = 'user_info' AND op IN ('INSERT', 'UPDATE', 'DELETE')
  ) GROUP BY id
),
gone AS (SELECT id AS gone_id FROM accounts WHERE op = 'DELETE')
SELECT id, user_id, province_id, CASE WHEN gone_id IS NULL THEN consignee END, CASE WHEN gone_id IS NULL THEN consignee_tel END, order_status,
       payment_way, CASE WHEN gone_id IS NULL THEN delivery_address END, create_time, total_amount, create_date, create_hour, ingest_ts
FROM orders LEFT JOIN gone ON gone_id = user_id WHERE id IS NOT NULL"""

STATEMENTS = {
    "deleted_user_erasure": ERASED_ORDERS_SQL,
    "order_backlog_daily": ORDER_BACKLOG_SQL,
    "change_feed_breaks": FEED_BREAKS_SQL,
    "buyer_value_segments": BUYER_SEGMENTS_SQL,
    "coupon_payback_daily": COUPON_PAYBACK_SQL,
    "unpaid_order_stream": UNPAID_ORDERS_SQL,
    "payment_reconciliation": PAYMENT_RECONCILIATION_SQL,
    "device_sessions": DEVICE_SESSIONS_SQL,
    "purchase_funnel": PURCHASE_FUNNEL_SQL,
    "channel_sales": CHANNEL_SALES_SQL,
    "user_history": USER_HISTORY_SQL,
    "order_fulfilment_daily": ORDER_FULFILMENT_SQL,
    "sku_bought_together": SKU_BOUGHT_TOGETHER_SQL,
}
