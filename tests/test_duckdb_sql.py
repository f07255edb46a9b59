"""Every batch job equals the DuckDB SQL stating its result, run over the same tables."""

from __future__ import annotations

import pytest

from rollkeep.plans import feed, feed_duckdb, order_docs, order_docs_duckdb, totals, views
from rollkeep.testing.compare import diff
from tests.conftest import data_dir

JOBS = [
    (order_docs, order_docs_duckdb, name)
    for name in [
        "customer_rollup", "customer_line_count", "customer_amount_sum", "customer_order_count_exact",
        "product_rollup", "state_city_rollup", "itemless_orders", "line_items_explode",
        "line_items_flatten", "line_items_explode_with_fields", "line_items_lateral_view",
        "line_subtotal_mismatch", "order_projection", "totals_table_read", "customer_moves",
        "repeated_orders", "products_bought_together", "customer_spend_ranking",
    ]
] + [
    (totals, order_docs_duckdb, name)
    for name in ["totals_merge_replace", "totals_merge_accumulate", "totals_reconciliation"]
] + [
    (feed, feed_duckdb, name)
    for name in [
        "order_batch_scan", "order_scan_struct_mismatch", "order_scan_key_alias", "order_scan_corrupt_capture",
        "feed_customer_rollup", "feed_rollup_with_alias", "archive_and_feed_rollup", "money_precision_drift",
        "feed_ingest_audit", "batch_emission_profile", "cross_batch_order_ids", "feed_quarantine_rollup",
        "batch_deltas", "feed_late_files", "customer_address_history",
        "feed_file_withdrawal",
    ]
] + [(views, feed_duckdb, "sql_view_rollup")]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,sql_module,name", JOBS, ids=[j[2] for j in JOBS])
def test_job_equals_its_duckdb_sql(spark, scale, module, sql_module, name):
    tables = data_dir(scale)
    result = getattr(module, name)(spark, tables)
    assert diff(result, getattr(sql_module, name.upper()), tables) is None



@pytest.mark.parametrize("module,sql_module,name", [
    (order_docs, order_docs_duckdb, "customer_spend_ranking"),
    (feed, feed_duckdb, "customer_address_history"),
    (feed, feed_duckdb, "feed_late_files"),
])
def test_ordered_job_over_many_ranges(spark, module, sql_module, name):
    """Small tables would otherwise end up in a single range."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        tables = data_dir("sf0.001")
        assert diff(getattr(module, name)(spark, tables), getattr(sql_module, name.upper()), tables) is None
    finally:
        spark.conf.set(setting, before)
