"""Run caller SQL over named relations.

Batch, streaming and micro-batch DataFrames can all be named in the SQL, in
braces; SQL over a stream is itself a stream. Inside a micro-batch
callback, pass the batch DataFrame here and its own session is used.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from rollkeep.operators import nested
from rollkeep.plans.feed import parsed_feed
from rollkeep.plans.order_docs import rollup_lines

# The customer rollup over a relation of line rows, in SQL.
CUSTOMER_ROLLUP_SQL = """
SELECT customer_id,
       count(DISTINCT order_id) AS orders_placed,
       count(item_id) AS products_purchased,
       CAST(sum(subtotal) AS DOUBLE) AS amount_spent
FROM {order_lines}
GROUP BY customer_id
"""


def sql_over_views(sql: str, views: Mapping[str, DataFrame], spark: SparkSession | None = None) -> DataFrame:
    """Run ``sql`` with each ``{name}`` in it standing for the DataFrame of that name.

    It runs in the DataFrames' own session (a micro-batch's session inside a
    batch callback). Views that the caller has registered stay as they are.
    """
    if not views and spark is None:
        raise ValueError("give at least one view or a session")
    session = spark or next(iter(views.values())).sparkSession
    return session.sql(sql, **views)


def sql_view_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer rollup in SQL over views of archived and landed line rows."""
    docs = rollup_lines(spark, tables_dir)
    feed = nested.flatten_items(parsed_feed(spark, tables_dir), from_text=True).select(*docs.columns)
    lines = sql_over_views(
        "SELECT * FROM {doc_lines} UNION ALL SELECT * FROM {feed_lines}", {"doc_lines": docs, "feed_lines": feed})
    return sql_over_views(CUSTOMER_ROLLUP_SQL, {"order_lines": lines})
