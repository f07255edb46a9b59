"""Streaming jobs over landing folders built by the tests.

Each landed file is one Parquet file of raw lines; modification times
give the landing order. The feed lines are made up for the tests.
"""

from __future__ import annotations

import json
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import StreamingQueryException

from rollkeep.operators import nested, rollups
from rollkeep.sources import json_lines
from rollkeep.sources.layout import FEED_LAYOUT
from rollkeep.streaming import maintain, sources

FEED_ARROW = pa.schema([("file_name", pa.string()), ("line_no", pa.int64()),
                        ("landed_at", pa.timestamp("us", tz="UTC")), ("line", pa.string())])


def order(order_id, customer_id, *items):
    return json.dumps({
        "order_id": order_id, "customer_id": customer_id, "city": "c", "state": "s", "pincode": 1,
        "line_items": [{"order_item_id": i, "order_item_product_id": 1, "order_item_quantity": 1,
                        "order_item_subtotal": amount, "order_item_product_price": amount} for i, amount in items],
    })


# Three made-up landed files.
FILES = [
    [order(1, 7, (10, 5.0), (11, 2.5)), order(2, 8, (12, 1.0))],
    [order(3, 7, (13, 4.0)), order(1, 7, (10, 5.0))],
    ["", '{"order_id": 9, "customer_id": 8, "line_items": [', order(4, None, (14, 3.0))],
]


def land(folder, files, start=0):
    os.makedirs(folder, exist_ok=True)
    for offset, lines in enumerate(files):
        k = start + offset
        name = f"landing/f{k:03d}.json"
        table = pa.table({"file_name": [name] * len(lines), "line_no": list(range(1, len(lines) + 1)),
                          "landed_at": [k * 1_000_000] * len(lines), "line": lines}, schema=FEED_ARROW)
        path = os.path.join(folder, f"f{k:03d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))


def batch_rollup(spark, files):
    rows = [(f"f{k}", i + 1, None, line) for k, lines in enumerate(files) for i, line in enumerate(lines)]
    lines = nested.flatten_items(json_lines.parse_order_lines(spark.createDataFrame(rows, FEED_LAYOUT)))
    return {r.customer_id: tuple(r)[1:] for r in rollups.customer_rollup(lines).collect()}


def by_batch(table):
    out = {}
    for r in table.history().where(F.col("batch_id") >= 0).collect():
        out.setdefault(r.batch_id, {})[r.customer_id] = (r.orders_placed, r.products_purchased, r.amount_spent)
    return out


@pytest.fixture
def landing(scratch):
    folder = f"{scratch}/landing"
    land(folder, FILES)
    return folder


def line_stream(spark, folder):
    return sources.line_rows(sources.landed_lines(spark, folder))


def test_complete_mode_emits_every_customer_each_batch(spark, scratch, landing):
    table = maintain.maintain_snapshot(line_stream(spark, landing), f"{scratch}/job", order_count="exact", slots=None)
    emitted = by_batch(table)
    assert {b: set(rows) for b, rows in emitted.items()} == {0: {7, 8}, 1: {7, 8}, 2: {7, 8, None}}
    assert emitted[1][7] == (2, 4, 16.5)
    assert {r.customer_id: tuple(r)[1:] for r in table.latest().collect()} == batch_rollup(spark, FILES)


def test_update_mode_emits_touched_customers_with_running_totals(spark, scratch, landing):
    table = maintain.maintain_upsert(line_stream(spark, landing), f"{scratch}/job")
    emitted = by_batch(table)
    assert {b: set(rows) for b, rows in emitted.items()} == {0: {7, 8}, 1: {7}, 2: {None}}
    # Order 1 arrives twice: its lines count again, the order once.
    assert emitted[1][7] == (2, 4, 16.5)
    assert {r.customer_id: tuple(r)[1:] for r in table.upserted("customer_id").collect()} == batch_rollup(spark, FILES)


def test_estimate_state_keeps_lines_and_amounts_exact(spark, scratch, landing):
    table = maintain.maintain_upsert(line_stream(spark, landing), f"{scratch}/job", order_count="estimate")
    got = {r.customer_id: tuple(r)[1:] for r in table.upserted("customer_id").collect()}
    assert got == batch_rollup(spark, FILES)


def test_stateless_deltas_count_a_resent_order_per_batch(spark, scratch, landing):
    table = maintain.maintain_accumulate(line_stream(spark, landing), f"{scratch}/job")
    assert by_batch(table) == {0: {7: (1, 2, 7.5), 8: (1, 1, 1.0)}, 1: {7: (2, 2, 9.0)}, 2: {None: (1, 1, 3.0)}}
    total = {r.customer_id: tuple(r)[1:] for r in table.accumulated("customer_id").collect()}
    assert total[7] == (3, 4, 16.5)
    assert batch_rollup(spark, FILES)[7] == (2, 4, 16.5)


def test_failed_batch_after_write_is_applied_once(spark, scratch, landing):
    clean = maintain.maintain_accumulate(line_stream(spark, landing), f"{scratch}/clean").accumulated("customer_id")
    calls = []

    def fail_batch_one_once(batch_id):
        calls.append(batch_id)
        if batch_id == 1 and calls.count(1) == 1:
            raise RuntimeError("made-up failure after the write of batch 1")

    root = f"{scratch}/job"
    with pytest.raises(StreamingQueryException):
        maintain.maintain_accumulate(line_stream(spark, landing), root, after_write=fail_batch_one_once)
    # The failed batch is stored whole; its rerun overwrites it.
    crashed = maintain.rollup_table(spark, root)
    assert crashed.batch_ids() == [-1, 0, 1]
    table = maintain.maintain_accumulate(line_stream(spark, landing), root, after_write=fail_batch_one_once)
    assert calls == [0, 1, 1, 2]
    assert sorted(map(tuple, table.accumulated("customer_id").collect()), key=str) == sorted(
        map(tuple, clean.collect()), key=str)


def test_files_of_one_micro_batch_are_rolled_up_one_by_one(spark, scratch):
    folder, root = f"{scratch}/landing", f"{scratch}/job"
    # The fourth and last of these made-up files have no line rows, but are batches too.
    land(folder, [*FILES, [""], *FILES, ["no order"]])
    calls = []

    def fail_once(batch_id):
        calls.append(batch_id)
        if calls == [2, 5]:
            raise RuntimeError("made-up failure after the write of files 3 to 5")

    def run():
        return maintain.maintain_accumulate(
            sources.landed_lines(spark, folder, 3), root, after_write=fail_once, compact_every=2, rows_of=sources.line_rows)

    with pytest.raises(StreamingQueryException):
        run()
    table = run()
    assert calls == [2, 5, 5, 7]
    alone = maintain.maintain_accumulate(line_stream(spark, folder), f"{scratch}/alone", compact_every=None)
    assert by_batch(table) == by_batch(alone)
    assert table.last_batch() == alone.last_batch() == 7
    assert table.batch_ids() == [6, 7]
    assert sorted(map(tuple, table.accumulated("customer_id").collect()), key=str) == sorted(
        map(tuple, alone.accumulated("customer_id").collect()), key=str)


def test_restart_resumes_and_idle_restart_changes_nothing(spark, scratch):
    folder, root = f"{scratch}/landing", f"{scratch}/job"
    land(folder, FILES[:2])
    maintain.maintain_upsert(line_stream(spark, folder), root)
    land(folder, FILES[2:], start=2)
    table = maintain.maintain_upsert(line_stream(spark, folder), root)
    before = sorted(map(tuple, table.history().collect()), key=str)
    table = maintain.maintain_upsert(line_stream(spark, folder), root)
    assert table.last_batch() == 2
    assert sorted(map(tuple, table.history().collect()), key=str) == before
    assert {r.customer_id: tuple(r)[1:] for r in table.upserted("customer_id").collect()} == batch_rollup(spark, FILES)


def test_ingest_and_flatten_append_every_line_once(spark, scratch, landing):
    rows = [(f"landing/f{k:03d}.json", i + 1, None, line) for k, lines in enumerate(FILES) for i, line in enumerate(lines)]
    expected = json_lines.parse_order_lines(spark.createDataFrame(rows, FEED_LAYOUT))
    path = maintain.append_parsed_orders(sources.landed_lines(spark, landing), f"{scratch}/ingest")
    maintain.append_parsed_orders(sources.landed_lines(spark, landing), f"{scratch}/ingest")
    got = spark.read.parquet(path)
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
    flat = spark.read.parquet(maintain.append_line_rows(sources.landed_lines(spark, landing), f"{scratch}/flat"))
    assert flat.count() == 6 and flat.columns[:2] == ["file_name", "line_no"]


def test_line_counts_per_batch(spark, scratch, landing):
    table = maintain.record_line_counts(sources.landed_lines(spark, landing), f"{scratch}/job")
    got = sorted((r.batch_id, r.file_name, r.line_rows) for r in table.history().where("batch_id >= 0").collect())
    assert got == [(0, "landing/f000.json", 3), (1, "landing/f001.json", 2), (2, "landing/f002.json", 1)]


@pytest.mark.parametrize("seed", [3, 11])
def test_any_grouping_of_whole_orders_into_files_gives_the_batch_rollup(spark, scratch, seed):
    rng = random.Random(seed)
    lines = [order(o, rng.choice([1, 2, 3, None]), *[(o * 10 + i, rng.randint(-5, 50)) for i in range(rng.randint(0, 3))])
             for o in range(1, 25)]
    lines += lines[:3]
    files = [[] for _ in range(rng.randint(2, 4))]
    for line in lines:
        rng.choice(files).append(line)
    files = [f or [""] for f in files]
    folder = f"{scratch}/landing"
    land(folder, files)
    table = maintain.maintain_upsert(line_stream(spark, folder), f"{scratch}/job")
    assert {r.customer_id: tuple(r)[1:] for r in table.upserted("customer_id").collect()} == batch_rollup(spark, files)


def test_compacting_streams_read_the_same(spark, scratch, landing):
    plain = maintain.maintain_accumulate(line_stream(spark, landing), f"{scratch}/a").accumulated("customer_id")
    folded = maintain.maintain_accumulate(line_stream(spark, landing), f"{scratch}/b", compact_every=2)
    assert sorted(map(tuple, folded.accumulated("customer_id").collect()), key=str) == sorted(
        map(tuple, plain.collect()), key=str)
    upserts = maintain.maintain_upsert(line_stream(spark, landing), f"{scratch}/c", compact_every=2)
    assert {r.customer_id: tuple(r)[1:] for r in upserts.upserted("customer_id").collect()} == batch_rollup(spark, FILES)


def test_stateful_jobs_use_rocksdb_state_and_leave_the_session_alone(spark, scratch, landing):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    maintain.maintain_upsert(line_stream(spark, landing), f"{scratch}/job")
    assert spark.conf.get(key) == before
    import glob

    assert glob.glob(f"{scratch}/job/checkpoint/state/0/0/*.changelog")


def test_json_lines_files_stream_under_the_declared_layout(spark, scratch):
    folder = f"{scratch}/json"
    os.makedirs(folder)
    for k, lines in enumerate(FILES):
        path = os.path.join(folder, f"orders-{k}.json")
        with open(path, "w") as out:
            out.write("\n".join(lines) + "\n")
        os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))
    orders = sources.landed_json_orders(spark, folder)
    assert orders.isStreaming
    lines = nested.flatten_items(orders)
    table = maintain.maintain_upsert(lines, f"{scratch}/job")
    assert {r.customer_id: tuple(r)[1:] for r in table.upserted("customer_id").collect()} == batch_rollup(spark, FILES)
    assert table.batch_ids() == [-1, 0, 1, 2]


def test_caller_sql_over_a_streaming_view(spark, scratch, landing):
    from rollkeep.plans.views import CUSTOMER_ROLLUP_SQL, sql_over_views

    stream_lines = line_stream(spark, landing)
    seen = []

    def per_batch(batch, batch_id):
        # Inside the callback the batch has its own session; SQL runs there.
        out = sql_over_views(CUSTOMER_ROLLUP_SQL, {"order_lines": batch})
        seen.append((batch_id, sorted(map(tuple, out.collect()), key=str)))

    maintain.for_each_batch(stream_lines, f"{scratch}/job", per_batch)
    assert [b for b, _ in seen] == [0, 1, 2]
    assert seen[1][1] == [(7, 2, 2, 9.0)]
    streaming_sql = sql_over_views("SELECT customer_id, item_id FROM {feed_stream}", {"feed_stream": stream_lines})
    assert streaming_sql.isStreaming


def test_refuses_a_table_whose_checkpoint_is_gone(spark, scratch, landing):
    import shutil

    root = f"{scratch}/job"
    maintain.maintain_upsert(line_stream(spark, landing), root)
    # The test removes the checkpoint it made, to stand for a lost one.
    shutil.rmtree(f"{root}/checkpoint")
    with pytest.raises(RuntimeError, match="has no commits"):
        maintain.maintain_upsert(line_stream(spark, landing), root)


def test_batches_stay_committed_after_the_checkpoint_drops_old_commits(spark, scratch):
    # Made-up files, one per batch; the checkpoint keeps only the last two.
    files = [[order(100 + k, k % 3, (1000 + k, 1.5))] for k in range(6)]
    folder, root = f"{scratch}/landing", f"{scratch}/job"
    land(folder, files)
    key = "spark.sql.streaming.minBatchesToRetain"
    before = spark.conf.get(key)
    spark.conf.set(key, "2")
    try:
        table = maintain.maintain_accumulate(line_stream(spark, folder), root)
    finally:
        spark.conf.set(key, before)
    assert len(os.listdir(f"{root}/checkpoint/commits")) < 6 * 2
    assert table.batch_ids() == [-1, 0, 1, 2, 3, 4, 5]
    assert {r.customer_id: tuple(r)[1:] for r in table.accumulated("customer_id").collect()} == batch_rollup(spark, files)


def test_running_stream_picks_up_files_as_they_land(spark, scratch):
    folder, root = f"{scratch}/landing", f"{scratch}/job"
    land(folder, FILES[:1])
    table = maintain.maintain_upsert(
        line_stream(spark, folder), root, trigger={"processingTime": "1 second"}, wait=False, query_name="customer_upserts"
    )
    [query] = [q for q in spark.streams.active if q.name == "customer_upserts"]
    try:
        query.processAllAvailable()
        assert table.batch_ids() == [-1, 0]
        land(folder, FILES[1:], start=1)
        query.processAllAvailable()
        assert table.batch_ids() == [-1, 0, 1, 2]
    finally:
        query.stop()
    assert {r.customer_id: tuple(r)[1:] for r in table.upserted("customer_id").collect()} == batch_rollup(spark, FILES)


def test_a_file_with_an_old_date_is_not_skipped(spark, scratch):
    folder, root = f"{scratch}/landing", f"{scratch}/job"
    land(folder, FILES[1:], start=10_000_000)
    maintain.maintain_upsert(line_stream(spark, folder), root)
    # Dated 115 days before the files already taken.
    land(folder, FILES[:1])
    table = maintain.maintain_upsert(line_stream(spark, folder), root)
    assert {r.customer_id: tuple(r)[1:] for r in table.upserted("customer_id").collect()} == batch_rollup(spark, FILES)


def test_the_table_hands_over_its_stream_and_is_read_by_name(spark, scratch, landing):
    def fail(batch_id):
        raise RuntimeError("made-up failure")

    table = maintain.maintain_accumulate(line_stream(spark, landing), f"{scratch}/failing", after_write=fail, wait=False)
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        table.stream.awaitTermination()
    table = maintain.maintain_upsert(line_stream(spark, landing), f"{scratch}/job")
    table.publish("customers_by_name", "upserted", "customer_id")
    assert {r.customer_id: tuple(r)[1:] for r in spark.sql("SELECT * FROM customers_by_name").collect()} == batch_rollup(spark, FILES)


def test_a_published_table_shows_newer_batches_and_folds(spark, scratch):
    folder, root = f"{scratch}/landing", f"{scratch}/job"
    land(folder, FILES[:1])
    maintain.maintain_upsert(line_stream(spark, folder), root).publish("growing_rollup", "upserted", "customer_id")
    land(folder, FILES[1:], start=1)
    table = maintain.maintain_upsert(line_stream(spark, folder), root)

    def published():
        return {r.customer_id: tuple(r)[1:] for r in spark.sql("SELECT * FROM growing_rollup").collect()}

    assert published() == batch_rollup(spark, FILES)
    table.compact("upserted", "customer_id")
    assert published() == batch_rollup(spark, FILES)


def test_complete_mode_keeps_only_the_newest_snapshots(spark, scratch):
    files = [[order(100 + k, k % 3, (1000 + k, 1.5))] for k in range(5)]
    land(f"{scratch}/landing", files)
    table = maintain.maintain_snapshot(line_stream(spark, f"{scratch}/landing"), f"{scratch}/job", order_count="exact")
    assert {r.customer_id: tuple(r)[1:] for r in table.latest().collect()} == batch_rollup(spark, files)
    assert {r.batch_id for r in table.history().collect()} == {3, 4}


def test_accumulated_money_is_exact(spark, scratch):
    # Made-up amounts whose sum as doubles is 0.30000000000000004.
    folder = f"{scratch}/landing"
    land(folder, [[order(1, 7, (10, 0.1))], [order(2, 7, (11, 0.2))]])
    table = maintain.maintain_accumulate(line_stream(spark, folder), f"{scratch}/job")
    assert table.accumulated("customer_id").first().amount_spent == 0.3
