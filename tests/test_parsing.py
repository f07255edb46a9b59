"""The JSON Lines parse against a brute-force parse written with Python's json module.

The brute force states the layout's rules directly: a field binds only
when its JSON type fits, a line that is not one JSON object gives NULL
everywhere, blank lines give no row, and the legacy key is read only
when the line has no ``line_items`` key.
"""

from __future__ import annotations

import decimal
import json
import re

import duckdb
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollkeep.sources import json_lines
from rollkeep.sources.layout import FEED_LAYOUT, ORDER_LAYOUT_ITEMS_AS_STRUCT
from rollkeep.testing.compare import normalise
from tests.conftest import data_dir

LONGS = ("order_id", "customer_id")
TEXTS = ("customer_fname", "customer_lname", "city", "state")
ITEM_LONGS = ("order_item_id", "order_item_product_id", "order_item_quantity")
ITEM_MONEY = ("order_item_product_price", "order_item_subtotal")


def _long(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def _text(v):
    return v if isinstance(v, str) else None


def _money(v):
    if isinstance(v, bool) or not isinstance(v, (int, decimal.Decimal)):
        return None
    return decimal.Decimal(v).quantize(decimal.Decimal("0.01"))


def _item(x):
    if not isinstance(x, dict):
        return None
    return tuple(_long(x.get(k)) for k in ITEM_LONGS) + tuple(_money(x.get(k)) for k in ITEM_MONEY)


def _items(v):
    return [_item(x) for x in v] if isinstance(v, list) else None


def brute_parse(line: str, alias: bool = False, struct_items: bool = False):
    """None for a blank line, else the eight parsed fields."""
    if re.fullmatch(r"\s*", line):
        return None
    try:
        o = json.loads(line, parse_float=decimal.Decimal)
    except ValueError:
        o = None
    if not isinstance(o, dict):
        return (None,) * 8
    if struct_items:
        items = _item(o["line_items"]) if isinstance(o.get("line_items"), dict) else None
    elif alias and "line_items" not in o:
        items = _items(o.get("line_iems"))
    else:
        items = _items(o.get("line_items"))
    return (
        _long(o.get("order_id")), _long(o.get("customer_id")),
        *(_text(o.get(k)) for k in TEXTS),
        _long(o.get("pincode")), items,
    )


def brute_reason(line: str):
    if re.fullmatch(r"\s*", line):
        return None
    try:
        o = json.loads(line, parse_float=decimal.Decimal)
    except ValueError:
        return "malformed"
    if not isinstance(o, dict):
        return "malformed"

    def bad(value, ok):
        return value is not None and not ok(value)

    def is_long(v):
        return _long(v) is not None

    def is_money(v):
        return _money(v) is not None

    if any(bad(o.get(k), is_long) for k in LONGS + ("pincode",)):
        return "type_mismatch"
    if any(bad(o.get(k), lambda v: isinstance(v, str)) for k in TEXTS):
        return "type_mismatch"
    items = o.get("line_items")
    if items is not None and not isinstance(items, list):
        return "type_mismatch"
    for it in items or []:
        if isinstance(it, dict) and (
            any(bad(it.get(k), is_long) for k in ITEM_LONGS) or any(bad(it.get(k), is_money) for k in ITEM_MONEY)
        ):
            return "type_mismatch"
    return None


# Made-up feed lines for the test, one per rule of the layout.
EDGE_LINES = [
    '{"order_id":1,"customer_id":7,"customer_fname":"Ann","customer_lname":"Lee","city":"X","state":"ab","pincode":725,'
    '"line_items":[{"order_item_id":10,"order_item_product_id":3,"order_item_quantity":2,'
    '"order_item_subtotal":250,"order_item_product_price":125.0}]}',
    '{"pincode":"00725","order_id":2,"customer_id":7,"line_items":[]}',
    '{"order_id":3,"customer_id":"7","line_items":null}',
    '{"order_id":4,"customer_id":8,"line_items":{"order_item_id":11,"order_item_subtotal":-3.50}}',
    '{"order_id":5,"customer_id":8,"city":"Y","line_items":[{"order_item_id":12,"order_item_quantity":',
    '{"order_id":6,customer_id:8}',
    "",
    "   ",
    '{"order_id":7,"customer_id":9,"line_iems":[{"order_item_id":13,"order_item_subtotal":1.25}]}',
    '{"order_id":8,"customer_id":9,"line_items":null,"line_iems":[{"order_item_id":14}]}',
    '{"order_id":9,"customer_id":9,"line_iems":{"order_item_id":15}}',
    '{"Order_id":10,"customer_id":9,"channel":"web","meta":{"a":[1,2]},"city":"Caf\\u00e9 \\u0418"}',
    '{"order_id":11,"customer_id":null,"line_items":[{"order_item_id":null,"order_item_subtotal":null},'
    '{"order_item_id":"16","order_item_subtotal":2}]}',
    '[1,2,3]',
    '{"order_id":13,"city":123,"state":true,"customer_fname":{"a":1},"customer_lname":["x"]}',
    '{"order_id":14,"line_items":[{"order_item_id":1,"order_item_subtotal":"1.50"},{"order_item_product_price": "2"}]}',
    '{"order_id":15} trailing',
    '{"order_id":16}{"order_id":17}',
    '{"order_id":18},{"order_id":19}',
    '{"order_id":20}, "x":1',
    "{'order_id':21}",
    'null',
    '{"order_id": 12 , "customer_id" :10, "customer_lname": "  Ma\\u0301ria  "}',
]


def _lines_df(spark, lines, file_name="f.json"):
    rows = [(file_name, i + 1, None, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, FEED_LAYOUT)


def _spark_rows(df):
    return normalise([tuple(r)[2:] for r in df.collect()])


def _brute_rows(lines, **kw):
    parsed = [brute_parse(line, **kw) for line in lines]
    return normalise([p for p in parsed if p is not None])


@pytest.mark.parametrize("alias", [False, True])
def test_edge_lines_follow_the_layout_rules(spark, alias):
    parsed = json_lines.parse_order_lines(_lines_df(spark, EDGE_LINES), legacy_alias=alias)
    assert _spark_rows(parsed) == _brute_rows(EDGE_LINES, alias=alias)


def test_edge_lines_struct_mismatch(spark):
    parsed = json_lines.parse_order_lines(_lines_df(spark, EDGE_LINES), layout=ORDER_LAYOUT_ITEMS_AS_STRUCT)
    assert _spark_rows(parsed) == _brute_rows(EDGE_LINES, struct_items=True)


def test_edge_lines_reasons(spark):
    classified = json_lines.classify_lines(_lines_df(spark, EDGE_LINES))
    got = {r.line_no: r.reason for r in classified.collect()}
    want = {i + 1: brute_reason(line) for i, line in enumerate(EDGE_LINES) if not re.fullmatch(r"\s*", line)}
    assert got == want
    assert got[2] == "type_mismatch" and got[5] == "malformed" and got[6] == "malformed"
    assert got[9] is None and got[11] is None


def test_malformed_lines_are_all_null(spark):
    parsed = json_lines.parse_order_lines(_lines_df(spark, EDGE_LINES))
    row = parsed.where(F.col("line_no") == 5).first()
    assert all(row[c] is None for c in parsed.columns[2:])


def test_line_shape_counts(spark):
    shaped = json_lines.with_line_shape(_lines_df(spark, EDGE_LINES)).orderBy("line_no").collect()
    assert [r.blank for r in shaped][6:8] == [True, True]
    assert [r.line_no for r in shaped if r.malformed] == [5, 6, 14, 17, 18, 19, 20, 21, 22]
    assert {r.line_no: r.n_items for r in shaped if r.n_items} == {1: 1, 13: 2, 16: 2}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("alias", [False, True])
def test_whole_feed_matches_brute_force(spark, scale, alias):
    tables = data_dir(scale)
    lines = [r[0] for r in duckdb.sql(f"SELECT line FROM '{tables}/order_feed.parquet'").fetchall()]
    feed = spark.read.schema(FEED_LAYOUT).parquet(f"{tables}/order_feed.parquet")
    parsed = json_lines.parse_order_lines(feed, legacy_alias=alias)
    assert _spark_rows(parsed) == _brute_rows(lines, alias=alias)


def test_read_json_orders_binds_by_name(spark, scratch):
    path = f"{scratch}/orders"
    import os

    os.makedirs(path)
    with open(f"{path}/part-1.json", "w") as out:
        out.write("\n".join(EDGE_LINES[:4]) + "\n")
    df = json_lines.read_json_orders(spark, path)
    rows = {r.order_id: r for r in df.collect() if r.order_id is not None}
    assert rows[1].line_items[0].order_item_subtotal == decimal.Decimal("250.00")
    assert rows[1].line_items[0].order_item_product_price == decimal.Decimal("125.00")
    assert rows[2].pincode is None and rows[2].line_items == []
    assert rows[4].line_items is None and rows[4].customer_id == 8


def test_files_are_read_as_strictly_as_lines(spark, scratch):
    # Invented lines with faults that Spark's own JSON reader lets through.
    lines = ['{"order_id":1,"line_items":[{"order_item_subtotal":"5.00"}]}', '{"order_id":2} trailing', '{"order_id":3,"city":7}', ' ', '{"order_id":4']
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(f"{scratch}/orders")
    got = [tuple(r)[:1] + (r.city, r.line_items) for r in json_lines.read_json_orders(spark, f"{scratch}/orders").collect()]
    assert got == [(1, None, [(None,) * 5]), (None, None, None), (3, None, None), (None, None, None)]


# Random made-up order lines: every field may be absent, null, of the
# wrong JSON type, or written with odd spacing, key order and extra keys;
# some lines are cut short or left blank.
_values = {
    "long": st.one_of(st.integers(-10**12, 10**12), st.none(), st.text(max_size=3), st.floats(allow_nan=False, allow_infinity=False)),
    "text": st.one_of(st.text(max_size=6), st.none(), st.integers(0, 99), st.booleans(), st.lists(st.integers(), max_size=2)),
    "money": st.one_of(
        st.decimals(min_value=-10**6, max_value=10**6, places=2, allow_nan=False, allow_infinity=False),
        st.integers(-1000, 1000), st.none(), st.sampled_from(["1.50", "7"])),
}
_item_st = st.fixed_dictionaries(
    {}, optional={k: _values["long"] for k in ITEM_LONGS} | {k: _values["money"] for k in ITEM_MONEY})
_order_st = st.fixed_dictionaries(
    {},
    optional={k: _values["long"] for k in LONGS + ("pincode",)}
    | {k: _values["text"] for k in TEXTS}
    | {"line_items": st.one_of(st.lists(_item_st, max_size=3), _item_st, st.none()),
       "line_iems": st.lists(_item_st, max_size=2), "channel": st.text(max_size=3)},
)


def _dump(order: dict, cut: int | None, spaced: bool) -> str:
    def default(v):
        if isinstance(v, decimal.Decimal):
            return float(v)
        raise TypeError

    text = json.dumps(order, default=default, separators=(", ", ": ") if spaced else (",", ":"))
    return text[:cut] if cut is not None else text


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(_order_st, st.one_of(st.none(), st.integers(1, 40)), st.booleans()), min_size=20, max_size=60),
       st.booleans())
def test_random_lines_match_brute_force(spark, rows, alias):
    lines = [_dump(o, cut, spaced) for o, cut, spaced in rows] + ["", "  "]
    parsed = json_lines.parse_order_lines(_lines_df(spark, lines), legacy_alias=alias)
    assert _spark_rows(parsed) == _brute_rows(lines, alias=alias)


def test_key_alias_scan_reports_null_items(spark, scratch):
    from rollkeep.plans import feed

    tables = data_dir("sf0.001")
    feed.order_scan_key_alias(spark, tables, f"{scratch}/scan")
    report = spark.read.parquet(f"{scratch}/scan/report").first()
    plain = feed.parsed_feed(spark, tables).where(F.col("line_items").isNull()).count()
    alias = spark.read.parquet(f"{scratch}/scan/orders").where(F.col("line_items").isNull()).count()
    assert (report.null_items_without_alias, report.null_items_with_alias) == (plain, alias)
    assert alias < plain


def test_quarantine_keeps_bad_lines_apart_and_clean_rows_go_on(spark, scratch):
    from rollkeep.plans import feed

    tables = data_dir("odd")
    quarantine = feed.order_scan_corrupt_capture(spark, tables, f"{scratch}/scan")
    clean = spark.read.parquet(f"{scratch}/scan/lines").where("reason = 'clean'")
    parsed = feed.parsed_feed(spark, tables)
    bad_keys = {(r.file_name, r.line_no) for r in quarantine.collect()}
    want = sorted(map(str, (r for r in parsed.collect() if (r.file_name, r.line_no) not in bad_keys)))
    assert sorted(map(str, clean.select(*parsed.columns).collect())) == want
    assert parsed.count() == clean.count() + len(bad_keys)


def test_preview_of_the_documents_is_ten_whole_rows(spark):
    import collections

    from rollkeep.plans import order_docs

    tables = data_dir("odd")
    rows = collections.Counter(map(str, order_docs.order_preview_ten(spark, tables).collect()))
    source = collections.Counter(map(str, order_docs.order_docs(spark, tables).collect()))
    assert sum(rows.values()) == 10
    assert all(source[r] >= n for r, n in rows.items())


def test_feed_rollup_parses_each_line_once(spark):
    from rollkeep.plans import feed

    plan = feed.feed_customer_rollup(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
