"""Rollups kept from stored summaries, against plain counts over small landed files.

The feed lines are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import StreamingQueryException

from rollkeep.operators.heavy_keys import heavy_keys
from rollkeep.operators.withdrawal import FileRollup
from rollkeep.plans import feed, feed_duckdb
from rollkeep.sources.summaries import Summaries
from rollkeep.streaming import quarantine, sources, stateless, versions
from rollkeep.testing.compare import diff
from tests.conftest import data_dir
from tests.test_streaming import land, order


def made_up_files(n=7, seed=1):
    """Orders that come again in other files, amended, emptied, under another customer, or without an id."""
    rng = random.Random(seed)
    files = []
    for _ in range(n):
        lines = []
        for _ in range(rng.randint(1, 9)):
            items = [(rng.choice([None, 1, 2]), rng.choice([None, 0.25, 10.1, -3.0])) for _ in range(rng.randint(0, 3))]
            lines.append(order(rng.choice([None, -64, -1, 0, 1, 63, 64, 65, 10**12]), rng.choice([None, 7, 8, 9]), *items))
        files.append([*lines, rng.choice(["", "cut {", '{"order_id": 1, "line_items": null}', '{"order_id": "5"}'])])
    return files


def parsed(files):
    for line in (line for lines in files for line in lines):
        try:
            yield json.loads(line)
        except ValueError:
            pass


def totals(orders):
    """Customer -> distinct orders, items and money of orders with lines."""
    found = defaultdict(lambda: (set(), [], []))
    for o in orders:
        for item in o["line_items"] or []:
            ids, items, amounts = found[o.get("customer_id")]
            ids.add(o["order_id"])
            items.append(item["order_item_id"])
            amounts.append(item["order_item_subtotal"])
    return {c: (len(ids - {None}), sum(i is not None for i in items),
                round(sum(a for a in amounts if a is not None), 2) if any(a is not None for a in amounts) else None)
            for c, (ids, items, amounts) in found.items()}


def by_customer(rows):
    return {r.customer_id: (r.orders_placed, r.products_purchased, r.amount_spent) for r in rows.collect()}


class FailOnce:
    def __init__(self, batch_id):
        self.batch_id, self.failed = batch_id, False

    def __call__(self, batch_id):
        if batch_id == self.batch_id and not self.failed:
            self.failed = True
            raise RuntimeError("failure made by the test")


def run_with_failure(job, at=3):
    """Run a job that fails in one batch after a write, then again to the end."""
    hook = FailOnce(at)
    with pytest.raises(StreamingQueryException):
        job(hook)
    return job(hook)


def test_exact_counts_without_state(spark, scratch):
    files = made_up_files()
    land(f"{scratch}/in", files)
    lines = sources.line_rows(sources.landed_lines(spark, f"{scratch}/in"))
    kept, _ = run_with_failure(lambda hook: stateless.keep_id_words(lines, f"{scratch}/job", hook, fold_every=2))
    assert by_customer(stateless.rollup_of_words(kept.read())) == totals(o for o in parsed(files) if isinstance(o.get("order_id"), (int, type(None))))
    for batch in (0, 2, 5):
        assert by_customer(stateless.rollup_of_words(kept.read(before=batch + 1))) == totals(
            o for o in parsed(files[: batch + 1]) if isinstance(o.get("order_id"), (int, type(None))))


def test_each_order_counts_in_its_latest_version(spark, scratch):
    files = made_up_files(seed=2)
    land(f"{scratch}/in", files)
    raw = sources.landed_lines(spark, f"{scratch}/in")
    kept, _ = run_with_failure(lambda hook: versions.keep_latest_versions(raw, f"{scratch}/job", hook, fold_every=2))

    def latest(upto):
        newest, without_id = {}, []
        for o in parsed(files[:upto]):
            if o.get("line_items") is not None:
                if o["order_id"] is None:
                    without_id.append(o)
                else:
                    newest[o["order_id"]] = o
        return totals([*newest.values(), *without_id])

    assert by_customer(versions.rollup_of_changes(kept.read())) == latest(len(files))
    assert by_customer(versions.rollup_of_changes(kept.read(before=4))) == latest(4)


def test_order_moves_to_another_customer_and_old_versions_come_late(spark, scratch):
    land(f"{scratch}/in", [[order(1, 7, (1, 5.0))], [order(1, 8, (1, 6.0), (2, 1.0))], [order(1, 8)], [order(1, 9, (1, 2.0))]])
    kept, _ = versions.keep_latest_versions(sources.landed_lines(spark, f"{scratch}/in"), f"{scratch}/job")
    states = [by_customer(versions.rollup_of_changes(kept.read(before=b))) for b in (1, 2, 3, 4)]
    assert states == [{7: (1, 1, 5.0)}, {8: (1, 2, 7.0)}, {}, {9: (1, 1, 2.0)}]


def test_daily_sketches_keep_their_bound(spark):
    tables = data_dir("sf0.001")
    lines = feed.feed_lines(spark, tables)
    got = stateless.recent_totals(stateless.merge_day_sketches(stateless.day_sketches(lines)))
    assert diff(got.drop("orders_placed"), f"SELECT * EXCLUDE (orders_placed) FROM ({feed_duckdb.RECENT_TOTALS})", tables) is None
    con = duckdb.connect()
    con.execute(f"CREATE VIEW order_feed AS SELECT * FROM '{tables}/order_feed.parquet'")
    con.execute("SET TimeZone='UTC'")
    exact = {r[:2]: r[2] for r in con.execute(f"SELECT day, customer_id, orders_placed FROM ({feed_duckdb.RECENT_TOTALS})").fetchall()}
    for r in got.collect():
        assert abs(r.orders_placed - exact[r.day, r.customer_id]) <= max(4, 0.15 * exact[r.day, r.customer_id])


def test_days_go_on_to_the_last_landed_file(spark, scratch):
    rows = [("a", 1, dt.datetime(2026, 1, 1), order(1, 7, (1, 5.0))), ("b", 1, dt.datetime(2026, 1, 2), ""), ("c", 1, dt.datetime(2026, 1, 5), order(1, 7, (1, 1.0)))]
    table = Summaries(spark, f"{scratch}/days", stateless.DAY_SKETCHES, stateless.merge_day_sketches, fold_every=1)
    for batch, row in enumerate(rows):
        table.add(stateless.day_sketches(spark.createDataFrame([row], "file_name string, line_no long, landed_at timestamp, line string")), batch)
        last = {r.day.day for r in stateless.recent_totals(table.read()).collect()}
        assert last == [{1}, {1, 2}, {1, 2, 3, 5}][batch]


def test_lines_stand_in_one_of_two_tables_after_a_failure_between_them(spark, scratch):
    files = made_up_files(seed=4)
    land(f"{scratch}/in", files)
    raw = sources.landed_lines(spark, f"{scratch}/in")
    run_with_failure(lambda hook: quarantine.split_orders(raw, f"{scratch}/job", hook))
    got = quarantine.stored_lines(spark, f"{scratch}/job").collect()
    want = {(f"landing/f{k:03d}.json", i + 1, k): line for k, lines in enumerate(files) for i, line in enumerate(lines) if line.strip()}
    assert len(got) == len(want) and {(r.file_name, r.line_no, r.batch_id) for r in got} == want.keys()
    for r in got:
        line = want[r.file_name, r.line_no, r.batch_id]
        assert (r.stored_in, r.raw) == (("quarantine", line) if line in ("cut {", '{"order_id": "5"}') else ("orders", None))


def test_lines_keep_the_batch_of_their_file_when_files_share_a_micro_batch(spark, scratch):
    files = made_up_files(seed=6)
    files[2] = [""]
    land(f"{scratch}/in", files)
    feed, fail_once = sources.landed_lines(spark, f"{scratch}/in", 3), FailOnce(5)
    with pytest.raises(StreamingQueryException):
        quarantine.split_orders(feed, f"{scratch}/job", fail_once, file_by_file=True)
    quarantine.split_orders(feed, f"{scratch}/job", fail_once, file_by_file=True)
    got = quarantine.stored_lines(spark, f"{scratch}/job").collect()
    want = [(f"landing/f{k:03d}.json", i + 1, k) for k, lines in enumerate(files) for i, line in enumerate(lines) if line.strip()]
    assert sorted((r.file_name, r.line_no, r.batch_id) for r in got) == want
    assert {r.stored_in for r in got} == {"orders", "quarantine"}


def test_files_can_be_withdrawn_and_come_back(spark, scratch):
    files = made_up_files(seed=5)
    rows = [(f"f{k}", o["order_id"], o.get("customer_id"), i["order_item_id"], i["order_item_subtotal"])
            for k, lines in enumerate(files) for o in parsed([lines]) for i in o.get("line_items") or []]
    lines = spark.createDataFrame(rows, "file_name string, order_id long, customer_id long, item_id long, subtotal double").withColumn(
        "subtotal", F.col("subtotal").cast("decimal(18,2)"))
    kept = FileRollup(spark, f"{scratch}/rollup")
    kept.deliver(lines)

    def state(*gone):
        return totals(o for k, own in enumerate(files) if k not in gone for o in parsed([own]) if not isinstance(o.get("order_id"), str) and "customer_id" in o)

    everything = state()
    assert by_customer(kept.rollup()) == everything
    changes = {r.customer_id: tuple(r)[1:] for r in kept.withdraw("f2").collect()}
    assert by_customer(kept.rollup()) == state(2)
    touched = {r[2] for r in rows if r[0] == "f2"}
    assert changes == {c: everything[c] + state(2).get(c, (0, 0, None)) for c in touched}
    assert kept.withdraw("f2").collect() == [] and by_customer(kept.rollup()) == state(2)
    # A corrected file takes the place of one that counts, and the withdrawn one returns.
    kept.deliver(lines.where("file_name = 'f3'").withColumn("customer_id", F.lit(99).cast("long")))
    assert by_customer(kept.rollup()).keys() - {99} == state(2, 3).keys()
    kept.deliver(lines.where("file_name IN ('f2', 'f3')"))
    assert by_customer(kept.rollup()) == everything


def test_heavy_keys_keep_their_bounds_however_rows_are_split(spark):
    rng = random.Random(6)
    keys = [None] * 700 + [1] * 9000 + [2] * 130 + [3] * 60 + list(range(100, 90_110))
    rng.shuffle(keys)
    n, counts = len(keys), {None: 700, 1: 9000, 2: 130}
    for parts in (1, 7):
        got = {r.k: r for r in heavy_keys(spark.createDataFrame([(k,) for k in keys], "k long").repartition(parts), "k").collect()}
        assert got.keys() == counts.keys()
        for k, r in got.items():
            assert abs(r.lines - counts[k]) <= 0.0002 * n and r.share == r.lines / n
    assert heavy_keys(spark.createDataFrame([], "k long"), "k").collect() == []


def test_order_shares_parse_each_line_once(spark):
    lines = spark.createDataFrame([], "file_name string, line_no long, landed_at timestamp, line string")
    plan = versions.order_shares(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
