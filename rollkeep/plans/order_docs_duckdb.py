"""DuckDB SQL stating what the document and totals jobs return.

Each constant is a complete query over views named after the input
tables (``order_docs``, ``customer_totals``). The tests run them with
DuckDB over the same Parquet files and compare the results with the
Spark jobs of the same name.
"""

# Line rows of the order documents, as a common table expression.
DOC_LINES = """
doc_lines AS (
  SELECT o.order_id, o.customer_id, o.city, o.state, o.pincode,
         u.item.order_item_id AS item_id, u.item.order_item_product_id AS product_id,
         u.item.order_item_quantity AS quantity, u.item.order_item_product_price AS price,
         u.item.order_item_subtotal AS subtotal
  FROM order_docs o, unnest(o.line_items) AS u(item)
)"""

CUSTOMER_ROLLUP = f"""
WITH {DOC_LINES}
SELECT customer_id, count(DISTINCT order_id) AS orders_placed, count(item_id) AS products_purchased,
       CAST(sum(subtotal) AS DOUBLE) AS amount_spent
FROM doc_lines GROUP BY customer_id
"""

CUSTOMER_LINE_COUNT = f"""
WITH {DOC_LINES}
SELECT customer_id, count(item_id) AS products_purchased FROM doc_lines GROUP BY customer_id
"""

CUSTOMER_AMOUNT_SUM = f"""
WITH {DOC_LINES}
SELECT customer_id, CAST(sum(subtotal) AS DOUBLE) AS amount_spent FROM doc_lines GROUP BY customer_id
"""

CUSTOMER_ORDER_COUNT_EXACT = f"""
WITH {DOC_LINES}
SELECT customer_id, count(DISTINCT order_id) AS orders_placed FROM doc_lines GROUP BY customer_id
"""

PRODUCT_ROLLUP = f"""
WITH {DOC_LINES}
SELECT product_id, count(DISTINCT order_id) AS orders_count, count(item_id) AS lines_count,
       CAST(sum(subtotal) AS DOUBLE) AS amount_total
FROM doc_lines GROUP BY product_id
"""

STATE_CITY_ROLLUP = f"""
WITH {DOC_LINES}
SELECT state, city, count(DISTINCT order_id) AS orders_count, count(item_id) AS lines_count,
       CAST(sum(subtotal) AS DOUBLE) AS amount_total
FROM doc_lines GROUP BY state, city
"""

ITEMLESS_ORDERS = """
SELECT order_id, customer_id,
       CASE WHEN line_items IS NULL THEN 'null_array' ELSE 'empty_array' END AS items_state
FROM order_docs WHERE line_items IS NULL OR len(line_items) = 0
"""

LINE_ITEMS_EXPLODE = """
SELECT o.order_id, o.customer_id, o.customer_fname, o.customer_lname, o.city, o.state, o.pincode,
       u.item AS lines
FROM order_docs o, unnest(o.line_items) AS u(item)
"""

LINE_ITEMS_FLATTEN = f"""
WITH {DOC_LINES}
SELECT * FROM doc_lines
"""

LINE_ITEMS_EXPLODE_WITH_FIELDS = """
SELECT o.order_id, o.customer_id, o.customer_fname, o.customer_lname, o.city, o.state, o.pincode,
       u.item.order_item_id AS order_item_id, u.item.order_item_product_id AS order_item_product_id,
       u.item.order_item_quantity AS order_item_quantity,
       u.item.order_item_product_price AS order_item_product_price,
       u.item.order_item_subtotal AS order_item_subtotal, u.item AS lines
FROM order_docs o, unnest(o.line_items) AS u(item)
"""

LINE_ITEMS_LATERAL_VIEW = """
SELECT o.order_id, o.customer_id, o.customer_fname, o.customer_lname, o.city, o.state, o.pincode,
       u.item.order_item_id AS order_item_id, u.item.order_item_product_id AS order_item_product_id,
       u.item.order_item_quantity AS order_item_quantity,
       u.item.order_item_subtotal AS order_item_subtotal,
       u.item.order_item_product_price AS order_item_product_price
FROM order_docs o, unnest(o.line_items) AS u(item)
"""

LINE_SUBTOTAL_MISMATCH = f"""
WITH {DOC_LINES}
SELECT order_id, item_id, product_id, quantity, price, subtotal,
       CAST(price * quantity AS DECIMAL(38, 2)) AS expected,
       CAST(subtotal - CAST(price * quantity AS DECIMAL(38, 2)) AS DECIMAL(38, 2)) AS gap
FROM doc_lines
WHERE price IS NOT NULL AND quantity IS NOT NULL AND subtotal IS NOT NULL
  AND subtotal <> CAST(price * quantity AS DECIMAL(38, 2))
"""

ORDER_PROJECTION = """
SELECT order_id, customer_id, city, state, pincode, line_items FROM order_docs
"""

TOTALS_TABLE_READ = """
SELECT customer_id, orders_placed, products_purchased, amount_spent FROM customer_totals
"""

TOTALS_MERGE_REPLACE = f"""
WITH {DOC_LINES},
src AS (
  SELECT customer_id, count(DISTINCT order_id) AS orders_placed, count(item_id) AS products_purchased,
         CAST(sum(subtotal) AS DOUBLE) AS amount_spent
  FROM doc_lines GROUP BY customer_id
)
SELECT customer_id, orders_placed, products_purchased, amount_spent FROM src
UNION ALL
SELECT t.customer_id, t.orders_placed, t.products_purchased, CAST(t.amount_spent AS DOUBLE)
FROM customer_totals t
WHERE NOT EXISTS (SELECT 1 FROM src s WHERE s.customer_id IS NOT DISTINCT FROM t.customer_id)
"""

TOTALS_MERGE_ACCUMULATE = f"""
WITH {DOC_LINES},
src AS (
  SELECT customer_id, count(DISTINCT order_id) AS orders_placed, count(item_id) AS products_purchased,
         CAST(sum(subtotal) AS DOUBLE) AS amount_spent
  FROM doc_lines GROUP BY customer_id
), both_sides AS (
  SELECT customer_id, orders_placed, products_purchased, amount_spent FROM src
  UNION ALL
  SELECT customer_id, orders_placed, products_purchased, CAST(amount_spent AS DOUBLE) FROM customer_totals
)
SELECT customer_id, sum(orders_placed)::BIGINT AS orders_placed,
       sum(products_purchased)::BIGINT AS products_purchased, sum(amount_spent) AS amount_spent
FROM both_sides GROUP BY customer_id
"""

TOTALS_RECONCILIATION = f"""
WITH {DOC_LINES},
c AS (
  SELECT customer_id, count(DISTINCT order_id) AS orders, count(item_id) AS lines,
         CAST(sum(subtotal) AS DOUBLE) AS amount
  FROM doc_lines GROUP BY customer_id
), s AS (
  SELECT customer_id, orders_placed AS orders, products_purchased AS lines,
         CAST(amount_spent AS DOUBLE) AS amount
  FROM customer_totals
)
SELECT COALESCE(s.customer_id, c.customer_id) AS customer_id,
       s.orders AS stored_orders, s.lines AS stored_lines, s.amount AS stored_amount,
       c.orders AS computed_orders, c.lines AS computed_lines, c.amount AS computed_amount,
       CASE
         WHEN c.present IS NULL THEN 'only_stored'
         WHEN s.present IS NULL THEN 'only_computed'
         WHEN s.orders IS NOT DISTINCT FROM c.orders AND s.lines IS NOT DISTINCT FROM c.lines
              AND ((s.amount IS NULL AND c.amount IS NULL)
                   OR abs(s.amount - c.amount) <= greatest(0.01, 1e-6 * abs(c.amount)))
           THEN 'match'
         ELSE 'differs'
       END AS status
FROM (SELECT *, true AS present FROM s) s
FULL OUTER JOIN (SELECT *, true AS present FROM c) c
  ON s.customer_id IS NOT DISTINCT FROM c.customer_id
"""

CUSTOMER_MOVES = """
SELECT customer_id,
       count(DISTINCT {'city': city, 'state': state, 'pincode': pincode}) AS addresses,
       count(DISTINCT order_id) AS orders
FROM order_docs GROUP BY customer_id
HAVING count(DISTINCT {'city': city, 'state': state, 'pincode': pincode}) >= 2
"""

REPEATED_ORDERS = """
SELECT order_id, count(*) AS copies,
       count(DISTINCT {'customer_id': customer_id, 'line_items': line_items}) AS versions,
       CAST(sum(coalesce(len(line_items), 0)) AS BIGINT) AS lines_total,
       CAST(max(coalesce(len(line_items), 0)) AS BIGINT) AS lines_largest
FROM order_docs WHERE order_id IS NOT NULL
GROUP BY order_id HAVING count(*) >= 2
"""

PRODUCTS_BOUGHT_TOGETHER = """
WITH held AS (
  SELECT DISTINCT order_id, item.order_item_product_id AS product_id
  FROM (SELECT order_id, unnest(line_items) AS item FROM order_docs)
  WHERE order_id IS NOT NULL AND item.order_item_product_id IS NOT NULL
), orders AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY ALL
)
SELECT product_a, product_b, orders_together, a.n AS orders_a, b.n AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM held) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN orders a ON a.product_id = product_a JOIN orders b ON b.product_id = product_b
"""

CUSTOMER_SPEND_RANKING = f"""
WITH {DOC_LINES}, spent AS (
  SELECT customer_id, sum(subtotal) AS amount FROM doc_lines
  WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING sum(subtotal) IS NOT NULL
)
SELECT customer_id, row_number() OVER best AS spend_rank, CAST(amount AS DOUBLE) AS amount_spent,
       CAST(amount AS DOUBLE) / nullif(CAST(sum(amount) OVER () AS DOUBLE), 0) AS share,
       CAST(sum(amount) OVER best AS DOUBLE) / nullif(CAST(sum(amount) OVER () AS DOUBLE), 0) AS running_share
FROM spent WINDOW best AS (ORDER BY amount DESC, customer_id)
"""
