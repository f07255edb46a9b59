"""The orders table and the alerts kept from landed files, against plain Python over the same lines."""

from __future__ import annotations

import json
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from rollkeep.plans import feed
from rollkeep.streaming import alerts, current_orders, sources
from tests.conftest import data_dir
from tests.test_kept_rollups import run_with_failure
from tests.test_line_repair import Wrong, as_tuples, plain_read
from tests.test_streaming import land, order


def read_or_mended(line):
    for mend in (False, True):
        try:
            return plain_read(line, mend)
        except Wrong:
            pass
    return None


def plain_orders(files):
    """(order, file number, line number, versions, first and last file) of each order, and the lines beyond repair."""
    versions, beyond = defaultdict(list), []
    for k, lines in enumerate(files):
        for i, line in enumerate(lines, 1):
            if line.strip():
                found = read_or_mended(line)
                if found is None:
                    beyond.append(line)
                elif found[0] is not None:
                    versions[found[0]].append((found, k, i))
    standing = {}
    for order_id, own in versions.items():
        last = max(own, key=lambda v: (v[0][-1] is not None, v[1], v[2]))
        standing[order_id] = (*last, len(own), own[0][1], own[-1][1])
    return standing, beyond


def kept(table):
    rows = table.read().collect()
    n = len(current_orders.ORDER_LAYOUT)
    orders = as_tuples([r for r in table.read().select(*current_orders.ORDER_LAYOUT.fieldNames()).collect()])
    places = {r.order_id: (int(r.file_name[9:12]), r.line_no, r.versions, int(r.first_landed.timestamp()), int(r.last_landed.timestamp())) for r in rows}
    assert len(rows) == len(places) == len(orders)
    return {o[0]: (o[:n], *places[o[0]]) for o in orders}


# Invented lines: orders sent again, moved, emptied, without items, to be mended, and beyond repair.
FILES = [
    [order(1, 7, (1, 5.0)), '{"order_id": "2", "customer_id": 7, "line_items": []}', "", order(None, 7, (1, 1.0))],
    ['{"order_id": 1, "customer_id": 8}', "cut {", '{order_id: 3, "city": "x, y: 1", "line_iems": {"order_item_id": "4"}}'],
    [order(2, 9, (1, 1.0)), order(2, 9, (1, 1.0)), '{"order_id": 4, "city": 5}', '{"order_id": 5}'],
    [], ['{"order_id": 5, "state": "s"}', order(1, 8)],
]


def test_orders_stand_in_their_latest_version(spark, scratch):
    land(f"{scratch}/in", FILES)
    raw = sources.landed_lines(spark, f"{scratch}/in")
    table, _ = run_with_failure(lambda hook: current_orders.keep_current_orders(raw, f"{scratch}/job", hook, fold_every=2), at=2)
    want, beyond = plain_orders(FILES)
    assert kept(table) == want and set(want) == {1, 2, 3, 5}
    left = spark.read.parquet(f"{scratch}/job/quarantine").collect()
    assert sorted(r.raw for r in left) == sorted(beyond) and all(r.reason for r in left)


@pytest.mark.parametrize("files_per_batch", [7, 1000])
def test_orders_of_the_feed(spark, scratch, files_per_batch):
    lines = feed.feed_lines(spark, data_dir("sf0.001")).orderBy("landed_at", "file_name", "line_no").collect()
    files = defaultdict(list)
    for r in lines:
        files[r.file_name].append(r.line)
    land(f"{scratch}/in", list(files.values()))
    raw = sources.landed_lines(spark, f"{scratch}/in", files_per_batch)
    table, _ = current_orders.keep_current_orders(raw, f"{scratch}/job")
    assert kept(table) == plain_orders(files.values())[0]


def plain_alerts(files):
    seen, spent, found = set(), defaultdict(list), {}
    for line in (line for lines in files for line in lines):
        o = json.loads(line, parse_float=Decimal)
        paid = [i["order_item_subtotal"] for i in o["line_items"] if i["order_item_subtotal"] is not None]
        key = o["order_id"], o["customer_id"]
        if None in key or key in seen or not paid:
            continue
        seen.add(key)
        own = spent[key[1]]
        if len(own) >= 5 and sum(own) > 0 and sum(paid) * len(own) > 10 * sum(own):
            found[key] = (sum(paid), len(own), float(sum(own)) / len(own))
        own.append(sum(paid))
    return found


@pytest.mark.parametrize("files_per_batch", [1, 4])
def test_alerts_do_not_depend_on_batches(spark, scratch, files_per_batch):
    # Invented orders: small ones, some sent again with another amount, now and then a large one.
    rng = random.Random(3)
    amounts = [None, -1.0, 1.0, 1.25, 2.0, 3.0]
    files = [[order(rng.choice([None, *range(90)]), rng.choice([None, 7, 8, 8, 8]),
                    *[(1, rng.choice(amounts) if rng.random() < 0.93 else 40.0) for _ in range(rng.randint(0, 3))])
              for _ in range(20)] for _ in range(8)]
    # Exactly ten times the usual total is no alert.
    files.append([*(order(100 + i, 1, (1, 1.0)) for i in range(5)), order(200, 1, (1, 10.0)), order(201, 1, (1, 25.01)), order(200, 1, (1, 99.0))])
    land(f"{scratch}/in", files)
    raw = sources.landed_lines(spark, f"{scratch}/in", files_per_batch)
    run_with_failure(lambda hook: alerts.alert_on_unusual_orders(raw, f"{scratch}/job", hook, fold_every=2), at=1)
    rows = alerts.alerts(spark, f"{scratch}/job").collect()
    got = {(r.order_id, r.customer_id): (r.order_total, r.earlier_orders, r.usual_total) for r in rows}
    want = plain_alerts(files)
    assert len(rows) == len(got) and got == want
    assert (201, 1) in want and (200, 1) not in want and len(want) > 2


def test_order_totals_parse_each_line_once(spark):
    lines = spark.createDataFrame([], "file_name string, line_no long, landed_at timestamp, line string")
    plan = alerts.order_totals(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_broken_lines_are_mended_once_for_both_tables(spark, scratch, monkeypatch):
    above_kept_rows, write = [], current_orders.write_partition

    def noted(rows, path, **partition):
        above_kept_rows.append(rows._jdf.queryExecution().optimizedPlan().toString().split("InMemoryRelation")[0])
        write(rows, path, **partition)

    monkeypatch.setattr(current_orders, "write_partition", noted)
    land(f"{scratch}/in", [[order(1, 7, (1, 5.0)), '{"order_id": "5"}', "cut {"]])
    table, _ = current_orders.keep_current_orders(sources.landed_lines(spark, f"{scratch}/in"), f"{scratch}/job")
    assert {r.order_id for r in table.read().collect()} == {1, 5}
    assert len(above_kept_rows) == 1 and "from_json" not in above_kept_rows[0]
