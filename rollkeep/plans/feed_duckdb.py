"""DuckDB SQL stating what the feed jobs return.

Each constant is a complete query over views named after the input
tables (``order_feed``, ``order_docs``, ``customer_totals``). The parse
is written out field by field from the rules of the declared layout:
a value binds only when its JSON type fits the field, a line that is
not one JSON object has every field NULL, and blank lines give no row.
The tests run these with DuckDB and compare them with the Spark jobs.
"""

from rollkeep.plans.order_docs_duckdb import DOC_LINES


def _long(doc: str, path: str) -> str:
    return (f"CASE WHEN json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN CAST(json_extract({doc}, '{path}') AS BIGINT) END")


def _text(doc: str, path: str) -> str:
    return f"CASE WHEN json_type({doc}, '{path}') = 'VARCHAR' THEN json_extract_string({doc}, '{path}') END"


def _money(doc: str, path: str) -> str:
    return (f"CASE WHEN json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN CAST(CAST(json_extract({doc}, '{path}') AS VARCHAR) AS DECIMAL(18, 2)) END")


def _item(doc: str) -> str:
    return (
        "struct_pack("
        f"order_item_id := {_long(doc, '$.order_item_id')}, "
        f"order_item_product_id := {_long(doc, '$.order_item_product_id')}, "
        f"order_item_quantity := {_long(doc, '$.order_item_quantity')}, "
        f"order_item_product_price := {_money(doc, '$.order_item_product_price')}, "
        f"order_item_subtotal := {_money(doc, '$.order_item_subtotal')})"
    )


def _items(key: str) -> str:
    return (f"CASE WHEN json_type(line, '$.{key}') = 'ARRAY' "
            f"THEN list_transform(json_extract(line, '$.{key}[*]'), lambda x: {_item('x')}) END")


# Parsed orders of the feed (``feed_orders``), plus ``line_items_alias``
# reading the legacy key when the line has no line_items key.
FEED_ORDERS = f"""
feed_src AS (
  SELECT file_name, line_no, landed_at, line,
         CASE WHEN json_valid(line) THEN json_type(CAST(line AS JSON)) = 'OBJECT' ELSE false END AS ok
  FROM order_feed
  WHERE NOT regexp_matches(line, '^\\s*$')
),
feed_orders AS (
  SELECT file_name, line_no, landed_at,
    CASE WHEN ok THEN {_long('line', '$.order_id')} END AS order_id,
    CASE WHEN ok THEN {_long('line', '$.customer_id')} END AS customer_id,
    CASE WHEN ok THEN {_text('line', '$.customer_fname')} END AS customer_fname,
    CASE WHEN ok THEN {_text('line', '$.customer_lname')} END AS customer_lname,
    CASE WHEN ok THEN {_text('line', '$.city')} END AS city,
    CASE WHEN ok THEN {_text('line', '$.state')} END AS state,
    CASE WHEN ok THEN {_long('line', '$.pincode')} END AS pincode,
    CASE WHEN ok THEN {_items('line_items')} END AS line_items,
    CASE WHEN ok AND json_type(line, '$.line_items') IS NULL THEN {_items('line_iems')}
         WHEN ok THEN {_items('line_items')} END AS line_items_alias,
    CASE WHEN ok AND json_type(line, '$.line_items') = 'OBJECT'
         THEN {_item("json_extract(line, '$.line_items')")} END AS line_items_struct
  FROM feed_src
)"""

# Files numbered in (landed_at, file_name) order from 0.
FEED_FILES = """
feed_files AS (
  SELECT file_name, min(landed_at) AS landed_at,
         row_number() OVER (ORDER BY min(landed_at), file_name) - 1 AS batch_id
  FROM order_feed GROUP BY file_name
)"""

FEED_LINES = """
feed_lines AS (
  SELECT o.file_name, o.line_no, o.order_id, o.customer_id, o.city, o.state, o.pincode,
         u.item.order_item_id AS item_id, u.item.order_item_product_id AS product_id,
         u.item.order_item_quantity AS quantity, u.item.order_item_product_price AS price,
         u.item.order_item_subtotal AS subtotal
  FROM feed_orders o, unnest(o.line_items) AS u(item)
)"""

_ROLLUP_SELECT = """customer_id, count(DISTINCT order_id) AS orders_placed, count(item_id) AS products_purchased,
       CAST(sum(subtotal) AS DOUBLE) AS amount_spent"""

ORDER_BATCH_SCAN = f"""
WITH {FEED_ORDERS}
SELECT file_name, line_no, order_id, customer_id, customer_fname, customer_lname, city, state, pincode, line_items
FROM feed_orders
"""

ORDER_SCAN_KEY_ALIAS = f"""
WITH {FEED_ORDERS}
SELECT file_name, line_no, order_id, customer_id, customer_fname, customer_lname, city, state, pincode,
       line_items_alias AS line_items
FROM feed_orders
"""

ORDER_SCAN_STRUCT_MISMATCH = f"""
WITH {FEED_ORDERS}
SELECT file_name, line_no, order_id, customer_id, customer_fname, customer_lname, city, state, pincode,
       line_items_struct AS line_items
FROM feed_orders
"""


def _bad_long(doc: str, path: str) -> str:
    return f"coalesce(json_type({doc}, '{path}') NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false)"


def _bad_text(doc: str, path: str) -> str:
    return f"coalesce(json_type({doc}, '{path}') NOT IN ('VARCHAR', 'NULL'), false)"


def _bad_money(doc: str, path: str) -> str:
    return f"coalesce(json_type({doc}, '{path}') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), false)"


_BAD_ITEM = " OR ".join([
    _bad_long("x", "$.order_item_id"), _bad_long("x", "$.order_item_product_id"),
    _bad_long("x", "$.order_item_quantity"), _bad_money("x", "$.order_item_product_price"),
    _bad_money("x", "$.order_item_subtotal"),
])

ORDER_SCAN_CORRUPT_CAPTURE = f"""
WITH {FEED_ORDERS}
SELECT file_name, line_no, landed_at, line AS raw,
       CASE WHEN NOT ok THEN 'malformed' ELSE 'type_mismatch' END AS reason
FROM feed_src
WHERE NOT ok
   OR {_bad_long('line', '$.order_id')} OR {_bad_long('line', '$.customer_id')} OR {_bad_long('line', '$.pincode')}
   OR {_bad_text('line', '$.customer_fname')} OR {_bad_text('line', '$.customer_lname')}
   OR {_bad_text('line', '$.city')} OR {_bad_text('line', '$.state')}
   OR coalesce(json_type(line, '$.line_items') NOT IN ('ARRAY', 'NULL'), false)
   OR (json_type(line, '$.line_items') = 'ARRAY'
       AND list_bool_or(list_transform(json_extract(line, '$.line_items[*]'), lambda x: {_BAD_ITEM})))
"""

FEED_CUSTOMER_ROLLUP = f"""
WITH {FEED_ORDERS}, {FEED_LINES}
SELECT {_ROLLUP_SELECT} FROM feed_lines GROUP BY customer_id
"""

FEED_ROLLUP_WITH_ALIAS = f"""
WITH {FEED_ORDERS}
SELECT {_ROLLUP_SELECT}
FROM (
  SELECT o.order_id, o.customer_id, u.item.order_item_id AS item_id, u.item.order_item_subtotal AS subtotal
  FROM feed_orders o, unnest(o.line_items_alias) AS u(item)
) GROUP BY customer_id
"""

ARCHIVE_AND_FEED_ROLLUP = f"""
WITH {FEED_ORDERS}, {FEED_LINES}, {DOC_LINES}
SELECT {_ROLLUP_SELECT}
FROM (
  SELECT order_id, customer_id, item_id, subtotal FROM doc_lines
  UNION ALL
  SELECT order_id, customer_id, item_id, subtotal FROM feed_lines
) GROUP BY customer_id
"""

SQL_VIEW_ROLLUP = ARCHIVE_AND_FEED_ROLLUP

MONEY_PRECISION_DRIFT = f"""
WITH {FEED_ORDERS}, {FEED_LINES},
sums AS (
  SELECT customer_id, CAST(sum(subtotal) AS DECIMAL(38, 2)) AS amount_exact,
         sum(CAST(CAST(CAST(CAST(subtotal AS DOUBLE) AS FLOAT) AS DOUBLE) * 1073741824.0 AS BIGINT)::HUGEINT) AS scaled
  FROM feed_lines GROUP BY customer_id
)
SELECT customer_id, amount_exact,
       CAST(CAST(CAST(scaled AS DOUBLE) / 1073741824.0 AS FLOAT) AS DOUBLE) AS amount_float,
       CAST(CAST(CAST(scaled AS DOUBLE) / 1073741824.0 AS FLOAT) AS DOUBLE) - CAST(amount_exact AS DOUBLE) AS drift
FROM sums
WHERE amount_exact IS NOT NULL
  AND abs(CAST(CAST(CAST(scaled AS DOUBLE) / 1073741824.0 AS FLOAT) AS DOUBLE) - CAST(amount_exact AS DOUBLE)) >= 0.01
"""

FEED_INGEST_AUDIT = f"""
WITH {FEED_ORDERS}, {FEED_FILES},
per_line AS (
  SELECT f.file_name,
         regexp_matches(f.line, '^\\s*$') AS blank,
         o.line_no IS NOT NULL AS parsed,
         o.line_no IS NOT NULL AND NOT s.ok AS malformed,
         o.line_no IS NOT NULL AND s.ok AS order_read,
         coalesce(len(o.line_items), 0) AS n_items
  FROM order_feed f
  LEFT JOIN feed_src s ON s.file_name = f.file_name AND s.line_no = f.line_no
  LEFT JOIN feed_orders o ON o.file_name = f.file_name AND o.line_no = f.line_no
)
SELECT p.file_name, ff.landed_at, ff.batch_id,
       count(*) AS lines,
       count(*) FILTER (WHERE blank) AS blank_lines,
       count(*) FILTER (WHERE malformed) AS malformed_lines,
       count(*) FILTER (WHERE order_read) AS orders_read,
       count(*) FILTER (WHERE order_read AND n_items = 0) AS orders_without_items,
       CAST(sum(CASE WHEN order_read THEN n_items ELSE 0 END) AS BIGINT) AS line_rows
FROM per_line p JOIN feed_files ff USING (file_name)
GROUP BY p.file_name, ff.landed_at, ff.batch_id
"""

# Line rows tagged with their file's batch id.
_BATCH_LINES = f"""
{FEED_ORDERS}, {FEED_FILES}, {FEED_LINES},
batch_lines AS (
  SELECT ff.batch_id, l.* FROM feed_lines l JOIN feed_files ff USING (file_name)
)"""

STREAM_BATCH_DELTAS = f"""
WITH {_BATCH_LINES}
SELECT batch_id, {_ROLLUP_SELECT} FROM batch_lines GROUP BY batch_id, customer_id
"""

STREAM_UPDATE_CHANGES = f"""
WITH {_BATCH_LINES},
touched AS (SELECT DISTINCT batch_id, customer_id FROM batch_lines)
SELECT t.batch_id, t.customer_id,
       count(DISTINCT l.order_id) AS orders_placed, count(l.item_id) AS products_purchased,
       CAST(sum(l.subtotal) AS DOUBLE) AS amount_spent
FROM touched t JOIN batch_lines l
  ON l.customer_id IS NOT DISTINCT FROM t.customer_id AND l.batch_id <= t.batch_id
GROUP BY t.batch_id, t.customer_id
"""

STREAM_COMPLETE_SNAPSHOTS = f"""
WITH {_BATCH_LINES},
seen AS (
  SELECT ff.batch_id, c.customer_id
  FROM feed_files ff
  JOIN (SELECT customer_id, min(batch_id) AS first_batch FROM batch_lines GROUP BY customer_id) c
    ON c.first_batch <= ff.batch_id
)
SELECT s.batch_id, s.customer_id,
       count(DISTINCT l.order_id) AS orders_placed, count(l.item_id) AS products_purchased,
       CAST(sum(l.subtotal) AS DOUBLE) AS amount_spent
FROM seen s JOIN batch_lines l
  ON l.customer_id IS NOT DISTINCT FROM s.customer_id AND l.batch_id <= s.batch_id
GROUP BY s.batch_id, s.customer_id
"""

STREAM_BATCH_CALLBACK = f"""
WITH {_BATCH_LINES}
SELECT ff.batch_id, ff.file_name, count(l.line_no) AS line_rows
FROM feed_files ff LEFT JOIN batch_lines l USING (batch_id)
GROUP BY ff.batch_id, ff.file_name
"""

BATCH_EMISSION_PROFILE = f"""
WITH {_BATCH_LINES},
per_batch AS (
  SELECT batch_id, count(*) AS line_rows, count(DISTINCT coalesce(CAST(customer_id AS VARCHAR), 'null')) AS update_rows
  FROM batch_lines GROUP BY batch_id
),
firsts AS (
  SELECT first_batch AS batch_id, count(*) AS new_customers
  FROM (SELECT customer_id, min(batch_id) AS first_batch FROM batch_lines GROUP BY customer_id)
  GROUP BY first_batch
)
SELECT ff.batch_id, ff.file_name, ff.landed_at,
       coalesce(p.line_rows, 0) AS line_rows, coalesce(p.update_rows, 0) AS update_rows,
       CAST(sum(coalesce(f.new_customers, 0)) OVER (ORDER BY ff.batch_id) AS BIGINT) AS complete_rows
FROM feed_files ff
LEFT JOIN per_batch p USING (batch_id)
LEFT JOIN firsts f USING (batch_id)
"""

CROSS_BATCH_ORDER_IDS = f"""
WITH {FEED_ORDERS}, {FEED_FILES}
SELECT o.order_id, count(DISTINCT o.file_name) AS files, count(*) AS occurrences,
       min(ff.batch_id) AS first_batch, max(ff.batch_id) AS last_batch
FROM feed_orders o JOIN feed_files ff USING (file_name)
WHERE o.order_id IS NOT NULL
GROUP BY o.order_id
HAVING count(DISTINCT o.file_name) >= 2
"""

# Streams that end with the whole feed consumed.
ORDER_STREAM_INGEST = ORDER_BATCH_SCAN

STREAM_FLATTEN_APPEND = f"""
WITH {FEED_ORDERS}, {FEED_LINES}
SELECT * FROM feed_lines
"""

ROLLUP_UPDATE_UPSERT = FEED_CUSTOMER_ROLLUP
ROLLUP_RESTART_RESUME = FEED_CUSTOMER_ROLLUP

ROLLUP_STATELESS_ACCUMULATE = f"""
WITH {_BATCH_LINES},
deltas AS (SELECT batch_id, {_ROLLUP_SELECT} FROM batch_lines GROUP BY batch_id, customer_id)
SELECT customer_id, sum(orders_placed)::BIGINT AS orders_placed,
       sum(products_purchased)::BIGINT AS products_purchased, sum(amount_spent) AS amount_spent
FROM deltas GROUP BY customer_id
"""

ROLLUP_REPLAY_SAFE_ACCUMULATE = ROLLUP_STATELESS_ACCUMULATE

TOTALS_ACCUMULATE_FEED = f"""
WITH {_BATCH_LINES},
deltas AS (SELECT batch_id, {_ROLLUP_SELECT} FROM batch_lines GROUP BY batch_id, customer_id),
terms AS (
  SELECT customer_id, orders_placed, products_purchased, amount_spent FROM deltas
  UNION ALL
  SELECT customer_id, orders_placed, products_purchased, CAST(amount_spent AS DOUBLE) FROM customer_totals
)
SELECT customer_id, sum(orders_placed)::BIGINT AS orders_placed,
       sum(products_purchased)::BIGINT AS products_purchased, sum(amount_spent) AS amount_spent
FROM terms GROUP BY customer_id
"""

FEED_QUARANTINE_ROLLUP = f"""
WITH {FEED_FILES}
SELECT ff.batch_id, q.file_name, q.reason, count(*) AS bad_lines
FROM ({ORDER_SCAN_CORRUPT_CAPTURE}) q JOIN feed_files ff USING (file_name)
GROUP BY ff.batch_id, q.file_name, q.reason
"""

BATCH_DELTAS = STREAM_BATCH_DELTAS

FEED_LATE_FILES = f"""
WITH {FEED_FILES},
ordered AS (
  SELECT file_name, landed_at, batch_id,
         min(landed_at) OVER (ORDER BY file_name ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS first_after
  FROM feed_files
)
SELECT file_name, landed_at, batch_id,
       CAST(epoch(landed_at) - epoch(first_after) AS BIGINT) AS late_by_seconds
FROM ordered WHERE first_after < landed_at
"""

CUSTOMER_ADDRESS_HISTORY = f"""
WITH {FEED_ORDERS}, firsts AS (
  SELECT customer_id, landed_at, file_name, line_no, city, state, pincode,
         struct_pack(city := city, state := translate(state, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
                     pincode := pincode) AS address
  FROM feed_orders
  WHERE customer_id IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL AND pincode IS NOT NULL
  QUALIFY order_id IS NULL
    OR row_number() OVER (PARTITION BY customer_id, order_id ORDER BY landed_at, file_name, line_no) = 1
), marked AS (
  SELECT *, lag(address) OVER arrival IS DISTINCT FROM address AS starts FROM firsts
  WINDOW arrival AS (PARTITION BY customer_id ORDER BY landed_at, file_name, line_no)
), numbered AS (
  SELECT *, CAST(sum(CAST(starts AS INT)) OVER (
    PARTITION BY customer_id ORDER BY landed_at, file_name, line_no) AS BIGINT) AS version FROM marked
), runs AS (
  SELECT customer_id, version, first(city ORDER BY landed_at, file_name, line_no) AS city,
         first(state ORDER BY landed_at, file_name, line_no) AS state,
         first(pincode ORDER BY landed_at, file_name, line_no) AS pincode,
         min(landed_at) AS valid_from, count(*) AS orders
  FROM numbered GROUP BY customer_id, version
)
SELECT customer_id, version, city, state, pincode, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY version) AS valid_to, orders
FROM runs
"""

ROLLUP_EXACT_STATELESS = FEED_CUSTOMER_ROLLUP

# Only the last version of an order to arrive counts; orders without an id all count.
ROLLUP_LATEST_VERSIONS = f"""
WITH {FEED_ORDERS}, versions AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, file_name DESC, line_no DESC) AS age
  FROM feed_orders WHERE line_items_alias IS NOT NULL
)
SELECT {_ROLLUP_SELECT}
FROM (
  SELECT order_id, customer_id, u.item.order_item_id AS item_id, u.item.order_item_subtotal AS subtotal
  FROM versions v, unnest(v.line_items_alias) AS u(item) WHERE order_id IS NULL OR age = 1
) GROUP BY customer_id
"""

STREAM_QUARANTINE = f"""
WITH {FEED_ORDERS}, {FEED_FILES}, bad AS ({ORDER_SCAN_CORRUPT_CAPTURE})
SELECT o.file_name, o.line_no, ff.batch_id, CASE WHEN b.raw IS NULL THEN 'orders' ELSE 'quarantine' END AS stored_in,
       CASE WHEN b.raw IS NULL THEN o.order_id END AS order_id, b.reason, b.raw
FROM feed_orders o JOIN feed_files ff USING (file_name) LEFT JOIN bad b USING (file_name, line_no)
"""

# Exact totals over each day and the two before it.
RECENT_TOTALS = f"""
WITH {FEED_ORDERS}, {FEED_LINES}, dated AS (
  SELECT l.*, CAST(f.landed_at AS DATE) AS landed
  FROM feed_lines l JOIN (SELECT DISTINCT file_name, line_no, landed_at FROM order_feed) f USING (file_name, line_no)
),
days AS (
  SELECT CAST(unnest(generate_series(min(landed_at)::DATE, max(landed_at)::DATE, INTERVAL 1 DAY)) AS DATE) AS day FROM order_feed
)
SELECT day, {_ROLLUP_SELECT} FROM days JOIN dated ON landed BETWEEN day - 2 AND day GROUP BY day, customer_id
"""

ROLLUP_AS_OF = f"""
WITH states AS ({STREAM_COMPLETE_SNAPSHOTS}),
marked AS (
  SELECT *, lag(batch_id) OVER w IS NULL OR (orders_placed, products_purchased, amount_spent) IS DISTINCT FROM
    lag((orders_placed, products_purchased, amount_spent)) OVER w AS starts
  FROM states WINDOW w AS (PARTITION BY customer_id ORDER BY batch_id)
)
SELECT customer_id, batch_id AS from_batch, lead(batch_id) OVER (PARTITION BY customer_id ORDER BY batch_id) - 1 AS to_batch,
       orders_placed, products_purchased, amount_spent
FROM marked WHERE starts
"""

# The largest file's customers, with and without that file.
FEED_FILE_WITHDRAWAL = f"""
WITH {FEED_ORDERS}, {FEED_LINES},
largest AS (SELECT file_name FROM feed_lines GROUP BY file_name ORDER BY count(*) DESC, file_name LIMIT 1),
marked AS (SELECT l.*, l.file_name = g.file_name AS gone FROM feed_lines l, largest g)
SELECT customer_id, count(DISTINCT order_id) AS orders_before, count(item_id) AS lines_before, CAST(sum(subtotal) AS DOUBLE) AS amount_before,
       count(DISTINCT order_id) FILTER (NOT gone) AS orders_after, count(item_id) FILTER (NOT gone) AS lines_after,
       CAST(sum(subtotal) FILTER (NOT gone) AS DOUBLE) AS amount_after
FROM marked GROUP BY customer_id HAVING bool_or(gone)
"""

# The rollup now against the rollup after a quarter of the files.
STREAM_STATE_AUDIT = f"""
WITH now AS ({FEED_CUSTOMER_ROLLUP}),
old AS (SELECT * FROM ({STREAM_COMPLETE_SNAPSHOTS}) WHERE batch_id = (SELECT count(DISTINCT file_name) // 4 FROM order_feed))
SELECT n.customer_id, n.orders_placed AS state_orders, n.products_purchased AS state_lines, n.amount_spent AS state_amount,
       o.orders_placed AS table_orders, o.products_purchased AS table_lines, o.amount_spent AS table_amount,
       CASE WHEN o.batch_id IS NULL THEN 'missing' ELSE 'stale' END AS status
FROM now n LEFT JOIN old o ON n.customer_id IS NOT DISTINCT FROM o.customer_id
WHERE o.batch_id IS NULL OR (n.orders_placed, n.products_purchased, n.amount_spent)
      IS DISTINCT FROM (o.orders_placed, o.products_purchased, o.amount_spent)
"""

ORDER_ALERTS = f"""
WITH {FEED_ORDERS}, totals AS (
  SELECT *, list_sum(list_transform(line_items_alias, lambda x: x.order_item_subtotal)) AS order_total,
         row_number() OVER (PARTITION BY order_id, customer_id ORDER BY landed_at, file_name, line_no) AS copy
  FROM feed_orders
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
    AND len(list_filter(line_items_alias, lambda x: x.order_item_subtotal IS NOT NULL)) > 0
),
compared AS (
  SELECT *, count(*) OVER earlier AS earlier_orders, sum(order_total) OVER earlier AS earlier_total
  FROM totals WHERE copy = 1
  WINDOW earlier AS (PARTITION BY customer_id ORDER BY landed_at, file_name, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT order_id, customer_id, file_name, line_no, landed_at, order_total, earlier_orders,
       CAST(earlier_total AS DOUBLE) / earlier_orders AS usual_total
FROM compared WHERE earlier_orders >= 5 AND earlier_total > 0 AND order_total * earlier_orders > 10 * earlier_total
"""
