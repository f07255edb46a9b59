"""Unnesting and rollups on small hand-built orders, odd rows included."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from rollkeep.operators import nested, rollups
from rollkeep.plans import order_docs
from rollkeep.sources.layout import ORDER_LAYOUT
from tests.conftest import data_dir


def item(i, product=1, qty=1, price="1.00", subtotal="1.00"):
    return (i, product, qty, None if price is None else D(price), None if subtotal is None else D(subtotal))


ORDERS = [
    (1, 100, "Ann", "Lee", "X", "AB", 725, [item(1, 5, 2, "10.00", "20.00"), item(2, 5, 1, "10.00", "9.00")]),
    (1, 100, "Ann", "Lee", "X", "AB", 725, [item(1, 5, 2, "10.00", "20.00"), item(2, 5, 1, "10.00", "9.00")]),
    (2, 100, "Ann", "Lee", "Y", "ab", 726, [item(3, 6, -1, "4.00", "-4.00")]),
    (3, 200, "Bo", " Kim ", "Z", "CD", 1, None),
    (4, 200, "Bo", "Kim", "Z", "CD", 1, []),
    (5, None, None, None, None, None, None, [item(4), item(5, subtotal=None)]),
    (6, None, None, None, None, None, None, [item(6)]),
    (None, 300, "Cy", "Ng", "W", "EF", 9, [item(None, 7, 1, None, None), (None, None, None, None, None)]),
]


@pytest.fixture
def orders(spark):
    return spark.createDataFrame(ORDERS, ORDER_LAYOUT)


def test_explode_drops_null_and_empty_arrays_and_repeats_rows(orders):
    exploded = nested.explode_items(orders)
    assert exploded.count() == 10
    assert exploded.where(F.col("order_id").isin(3, 4)).count() == 0
    assert exploded.where(F.col("order_id") == 1).count() == 4


def test_explode_with_fields_has_thirteen_matching_columns(orders):
    out = nested.explode_with_fields(orders)
    assert len(out.columns) == 13 and out.columns[-1] == "lines"
    for row in out.collect():
        if row.lines is not None:
            assert row.order_item_subtotal == row.lines.order_item_subtotal


def test_lateral_view_lists_subtotal_before_price(orders):
    out = nested.lateral_view_items(orders)
    assert out.columns[-2:] == ["order_item_subtotal", "order_item_product_price"]
    assert sorted(map(tuple, out.collect()), key=str) == sorted(
        (tuple(r)[:-1][:10] + (r.order_item_subtotal, r.order_item_product_price)
         for r in nested.explode_with_fields(orders).collect()), key=str)


def test_flatten_renames_and_keeps_values(orders):
    lines = nested.flatten_items(orders)
    assert lines.columns == list(nested.LINE_COLUMNS)
    row = lines.where((F.col("order_id") == 2)).first()
    assert (row.item_id, row.product_id, row.quantity, row.price, row.subtotal) == (3, 6, -1, D("4.00"), D("-4.00"))


def test_customer_rollup_rules(orders):
    got = {r.customer_id: tuple(r)[1:] for r in rollups.customer_rollup(nested.flatten_items(orders)).collect()}
    # Customer 100: orders 1 (sent twice) and 2; four lines of order 1 plus one of order 2.
    assert got[100] == (2, 5, 20.0 + 9.0 + 20.0 + 9.0 - 4.0)
    # Customer 200 has only itemless orders, so no row.
    assert 200 not in got
    # NULL customers form one group.
    assert got[None] == (2, 3, 2.0)
    # NULL order id counts no order; NULL item ids no line; all-NULL subtotals give NULL.
    assert got[300] == (0, 0, None)


def test_single_measures_equal_rollup_columns(orders):
    lines = nested.flatten_items(orders)
    full = {r.customer_id: r for r in rollups.customer_rollup(lines).collect()}
    for measure in ("orders_placed", "products_purchased", "amount_spent"):
        for r in rollups.single_measure(lines, measure).collect():
            assert r[measure] == full[r.customer_id][measure]


def test_group_rollups_count_products_and_places(orders):
    lines = nested.flatten_items(orders)
    by_product = {r.product_id: tuple(r)[1:] for r in rollups.rollup(lines, ("product_id",), rollups.GROUP_MEASURES).collect()}
    assert by_product[5] == (1, 4, 58.0)
    by_place = {(r.state, r.city): r.orders_count for r in rollups.rollup(lines, ("state", "city"), rollups.GROUP_MEASURES).collect()}
    assert by_place[("AB", "X")] == 1 and by_place[("ab", "Y")] == 1


def test_itemless_orders(orders):
    got = sorted((r.order_id, r.items_state) for r in nested.itemless_orders(orders).collect())
    assert got == [(3, "null_array"), (4, "empty_array")]


def test_preview_rows_are_whole_input_rows(orders):
    rows = nested.preview(orders, 3).collect()
    assert len(rows) == 3
    assert all(tuple(r) in [tuple(o) for o in orders.collect()] for r in rows)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_estimate_within_bound_for_every_customer(spark, scale):
    check = order_docs.approx_order_count_check(spark, data_dir(scale))
    assert check.where(~F.col("within_bound")).count() == 0
    assert check.count() == order_docs.customer_rollup(spark, data_dir(scale)).count()


def test_hot_customer_is_reduced_in_two_levels(spark, capsys):
    order_docs.customer_rollup(spark, data_dir("sf0.001")).explain()
    plan = capsys.readouterr().out
    # The distinct count first groups by (customer, order), then by customer,
    # each level combining map-side before its shuffle.
    assert plan.count("HashAggregate") >= 4
    assert "hashpartitioning(customer_id" in plan


def test_rollup_scan_reads_only_the_needed_item_fields(spark, capsys):
    order_docs.customer_rollup(spark, data_dir("sf0.001")).explain("formatted")
    scan = [line for line in capsys.readouterr().out.splitlines() if line.startswith("ReadSchema")][0]
    assert "order_item_subtotal" in scan and "order_item_id" in scan
    assert "order_item_product_price" not in scan and "customer_fname" not in scan
