"""The key profile equals a plain walk over the parsed lines."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from rollkeep.operators.key_profile import declared_types, key_profile
from rollkeep.plans import feed
from rollkeep.sources.layout import FEED_LAYOUT, ORDER_LAYOUT
from tests.conftest import data_dir

NAMES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "number", float: "number"}


def walk(value, path=""):
    inner = []
    if isinstance(value, dict):
        inner = [(f"{path}.{k}" if path else k, v) for k, v in value.items()]
    elif isinstance(value, list):
        inner = [(f"{path}[]", v) for v in value]
    for below, v in inner:
        yield below, NAMES[type(v)]
        yield from walk(v, below)


def plain_profile(rows):
    found, declared = {}, declared_types(ORDER_LAYOUT)
    for file_name, line_no, landed_at, line in rows:
        try:
            value = json.loads(line)
        except ValueError:
            continue
        if isinstance(value, dict):
            for key in set(walk(value)):
                found.setdefault(key, []).append((file_name, landed_at))
    return {(path, kind, len(at), len({f for f, _ in at}), min(t for _, t in at), max(t for _, t in at),
             "undeclared" if path not in declared else "declared" if kind in ("null", declared[path]) else "wrong_type")
            for (path, kind), at in found.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_profile_of_the_feed(spark, scale):
    rows = [tuple(r) for r in feed.feed_lines(spark, data_dir(scale)).collect()]
    got = [tuple(r) for r in feed.feed_key_profile(spark, data_dir(scale)).collect()]
    assert set(got) == plain_profile(rows) and len(got) == len(set(got))


def test_odd_lines(spark):
    # Invented lines: deep nesting, keys that differ in case or by escapes, dots in keys, text after the object.
    deep = "7"
    for i in range(20):
        deep = f'{{"k{i}":[{deep}]}}' if i % 2 else f'[{deep}, null]'
    lines = [
        '{"City": 1, "city": "x", "c\\u0069ty2": true}', '{"a.b": 1, "a": {"b": 2}}', f'{{"deep": {deep}}}', '{"pincode": "01"}',
        '{"line_items": {"order_item_id": 1}}', '{"line_items": [[1], {"order_item_id": {}}, 5, null]}', '{"a": 1} x', '{"a": 1}, {"b": 2}',
        '[{"a": 1}]', "5", "", "{}", '{"a": [}', '{"a": 1, "a": 2}', '{"": {"": 1.5e3}}',
    ]
    landed = dt.datetime(2026, 1, 1)
    rows = [(f"file{i % 2}", i, landed + dt.timedelta(hours=i), line) for i, line in enumerate(lines)]
    got = [tuple(r) for r in key_profile(spark.createDataFrame(rows, FEED_LAYOUT), ORDER_LAYOUT).collect()]
    assert set(got) == plain_profile(rows) and len(got) == len(set(got))
    assert ("line_items", "object", 1, 1, *[landed + dt.timedelta(hours=4)] * 2, "wrong_type") in got
    assert key_profile(spark.createDataFrame([], FEED_LAYOUT), ORDER_LAYOUT).collect() == []
