"""Mended feed lines equal a plain repair of the same text."""

from __future__ import annotations

import json
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rollkeep.plans import feed
from rollkeep.sources.json_lines import classify_lines
from rollkeep.sources.layout import HEADER_FIELDS, ITEM_FIELDS
from rollkeep.sources.line_repair import mend_lines, quote_keys
from tests.conftest import data_dir

NUMBER = {"bigint": (r"-?\d+", r"-?\d+"), "decimal(18,2)": (r"-?\d+(\.\d+)?", r"-?\d+(\.\d{1,2})?")}


class Wrong(Exception):
    pass


def field(value, kind, mend):
    """The value as its declared type; numbers arrive as their text inside a Number."""
    if value is None:
        return None
    if kind == "string":
        if type(value) is not str:
            raise Wrong
        return value
    plain, in_quotes = NUMBER[kind]
    text = value.text if isinstance(value, Number) else value
    if not isinstance(text, str) or not re.fullmatch(plain if isinstance(value, Number) else in_quotes, text):
        raise Wrong
    if not isinstance(value, Number) and not mend:
        raise Wrong
    number = Decimal(text)
    if abs(number) >= (2**63 if kind == "bigint" else 10**16):
        raise Wrong
    return int(number) if kind == "bigint" else number.quantize(Decimal("0.01"))


class Number:
    def __init__(self, text):
        self.text = text


def plain_read(line, mend):
    """The order in a line, or Wrong if it doesn't fit the layout."""
    if mend:
        pieces = re.findall(r'"(?:[^"\\]|\\.)*"|[^"]+|"', line)
        line = "".join(p if p[0] == '"' else re.sub(r"([{,]\s*)(\w+)(\s*:)", r'\1"\2"\3', p, flags=re.A) for p in pieces)
    try:
        order = json.loads(line, parse_int=Number, parse_float=Number)
    except ValueError:
        raise Wrong from None
    if not isinstance(order, dict):
        raise Wrong
    items = order.get("line_items" if "line_items" in order else "line_iems")
    if mend and isinstance(items, dict):
        items = [items]
    if items is not None:
        if not isinstance(items, list) or not all(i is None or isinstance(i, dict) for i in items):
            raise Wrong
        items = [i and tuple(field(i.get(n), t.simpleString(), mend) for n, t in ITEM_FIELDS) for i in items]
    return (*(field(order.get(n), t.simpleString(), mend) for n, t in HEADER_FIELDS), items)


def plain_repair(lines):
    out = []
    for *key, line in lines:
        if not line.strip():
            continue
        try:
            plain_read(line, mend=False)
        except Wrong:
            try:
                out.append((*key, *plain_read(line, mend=True)))
            except Wrong:
                pass
    return out


def as_tuples(rows):
    return [(*tuple(r)[:-1], r.line_items and [i and tuple(i) for i in r.line_items]) for r in rows]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_repair_of_the_feed(spark, scale, scratch):
    tables = data_dir(scale)
    lines = [tuple(r) for r in feed.feed_lines(spark, tables).select("file_name", "line_no", "line").collect()]
    want = plain_repair(lines)
    got = as_tuples(feed.feed_line_repair(spark, tables, f"{scratch}/repair").collect())
    assert sorted(got, key=repr) == sorted(want, key=repr) and want
    n_lines = sum(bool(line.strip()) for *_, line in lines)
    orders, left = (spark.read.parquet(f"{scratch}/repair/{name}") for name in ("orders", "quarantine"))
    assert orders.where("part = 'bad'").count() == len(want)
    assert orders.count() + left.count() == n_lines and left.where("raw IS NULL OR reason IS NULL").isEmpty()


def test_odd_lines(spark):
    # Invented lines: faults next to strings that look like faults, and faults that nothing can mend.
    lines = [
        '{order_id: 1, "city": "a, b: \\"c: d", "state":"{x:1}"}', '{"order_id": "007", "pincode":"-012", "customer_id": "0"}',
        '{"order_id": "1.0"}', '{"order_id": "99999999999999999999"}', '{"order_id": ""}', '{"order_id": "1 "}', '{"order_id": true}',
        '{"line_items": {"order_item_id": "5", "order_item_subtotal": "00.5", "order_item_product_price": "-007"}}',
        '{"line_iems": {"order_item_id": 5}}', '{line_iems: [{order_item_subtotal: "1.234"}]}', '{line_iems: [{order_item_subtotal: "1.23"}]}',
        '{"line_items": null, "line_iems": {"order_item_id": "x"}}', '{"line_items": 5}', '{"line_items": [{"order_item_id": 1}, 7]}',
        '{"order_id": 1', '{order-id: 1}', '{"city": 5}', '{order_id: 1} x', 'order_id: 1', '{"order_id": 5, "meta": {"city": 5}, x1: "y\\\\"}',
        '{"pincode": "5", "meta": {"pincode": "6", city: "\\u00e9"}, "city": "\\u00e9 {a:1}"}',
    ]
    rows = [("f", i, line) for i, line in enumerate(lines)]
    bad = classify_lines(spark.createDataFrame(rows, "file_name string, line_no long, line string"), legacy_alias=True).where("reason IS NOT NULL")
    found = mend_lines(bad.select("file_name", "line_no", "raw"), ["file_name", "line_no"])
    assert sorted(as_tuples(found.where("reason IS NULL").drop("raw", "reason").collect())) == sorted(plain_repair(rows))
    assert found.count() == bad.count() and found.where("reason IS NOT NULL").count() > 5


def test_strings_never_change(spark):
    text = '{"a": "x, y: 1 {z: 2", b: "\\\\", c : "\\", d: 1", "e":[{f:1,g:2}]}'
    mended = spark.createDataFrame([(text,)], "line string").select(quote_keys(F.col("line"))).first()[0]
    assert mended == '{"a": "x, y: 1 {z: 2", "b": "\\\\", "c" : "\\", d: 1", "e":[{"f":1,"g":2}]}'


def test_types_are_judged_at_their_declared_place(spark):
    fine = ['{"line_iems":[{"order_item_subtotal":"5.00"}]}', '{"meta":{"city":5}}', '{"order_item_subtotal":"x"}', '{"line_items":[{"meta":{"order_item_subtotal":"x"}}]}']
    wrong = ['{"city":5}', '{"city":{}}', '{"line_items":[{"order_item_subtotal":"5.00"}]}', '{"meta":{"city":5},"pincode":"1"}', '{"state":false,"meta":{"city":5}}']
    rows = [("f", i, line) for i, line in enumerate(fine + wrong)]
    got = classify_lines(spark.createDataFrame(rows, "file_name string, line_no long, line string"))
    assert {r.line_no for r in got.where("reason IS NOT NULL").collect()} == set(range(len(fine), len(rows)))
