"""Merges into stored totals, and the batch-keyed result table."""

from __future__ import annotations

import pytest

from rollkeep.operators import merge
from rollkeep.sources.batch_table import BatchTable
from rollkeep.sources.layout import ROLLUP_LAYOUT, TOTALS_LAYOUT

TARGET = [
    (1, 5, 10, 100.5),     # matched
    (2, 1, 1, 1.25),       # only in target
    (None, 3, 3, 30.0),    # NULL key, matched by the NULL source key
    (4, 2, None, None),    # matched, NULL measures
]
SOURCE = [
    (1, 2, 3, 4.0),
    (3, 1, 1, 2.5),        # new key
    (None, 1, 2, None),
    (4, 1, 1, 1.0),
]


@pytest.fixture
def target(spark):
    return spark.createDataFrame(TARGET, TOTALS_LAYOUT)


@pytest.fixture
def source(spark):
    return spark.createDataFrame(SOURCE, ROLLUP_LAYOUT)


def rows(df):
    return {r.customer_id: tuple(r)[1:] for r in df.collect()}


def test_merge_replace(target, source):
    got = rows(merge.merge_replace(target, source))
    assert got == {1: (2, 3, 4.0), 2: (1, 1, 1.25), None: (1, 2, None), 3: (1, 1, 2.5), 4: (1, 1, 1.0)}


def test_merge_replace_is_idempotent(target, source):
    once = merge.merge_replace(target, source)
    assert rows(merge.merge_replace(once, source)) == rows(once)


def test_merge_accumulate(target, source):
    got = rows(merge.merge_accumulate(target, source))
    assert got == {1: (7, 13, 104.5), 2: (1, 1, 1.25), None: (4, 5, 30.0), 3: (1, 1, 2.5), 4: (3, 1, 1.0)}


def test_merge_accumulate_twice_adds_twice(target, source):
    twice = rows(merge.merge_accumulate(merge.merge_accumulate(target, source), source))
    assert twice[1] == (9, 16, 108.5)


def test_float_money_is_widened_exactly(spark):
    stored = spark.createDataFrame([(1, 1, 1, 0.1)], TOTALS_LAYOUT)
    empty = spark.createDataFrame([], ROLLUP_LAYOUT)
    import numpy as np

    assert rows(merge.merge_replace(stored, empty))[1][2] == float(np.float32(0.1))


def test_reconcile_statuses(spark, target, source):
    computed = spark.createDataFrame([(1, 5, 10, 100.5 + 5e-5), (2, 1, 1, 1.3), (None, 3, 3, None), (9, 1, 1, 1.0)],
                                     ROLLUP_LAYOUT)
    got = {r.customer_id: r.status for r in merge.reconcile(target, computed).collect()}
    assert got == {1: "match", 2: "differs", None: "differs", 4: "only_stored", 9: "only_computed"}


def test_batch_table_create_is_idempotent(spark, scratch, target):
    table = BatchTable(spark, f"{scratch}/t", ROLLUP_LAYOUT).create(target)
    table.create()
    assert table.last_batch() == -1
    assert rows(table.latest()) == {k: (a, b, c) for k, a, b, c in TARGET}


def test_batch_table_replayed_batch_is_applied_once(spark, scratch, source):
    table = BatchTable(spark, f"{scratch}/t", ROLLUP_LAYOUT).create()
    table.write(source, 0)
    table.write(source, 1)
    table.write(source, 1)  # a replay of batch 1
    assert rows(table.accumulated("customer_id"))[1] == (4, 6, 8.0)
    assert rows(table.upserted("customer_id"))[1] == (2, 3, 4.0)
    assert table.last_batch() == 1
    assert table.history().count() == 2 * len(SOURCE)


def test_batch_table_counts_empty_batches(spark, scratch, source):
    table = BatchTable(spark, f"{scratch}/t", ROLLUP_LAYOUT).create()
    table.write(source, 0)
    table.write(source.where("customer_id > 100"), 1)
    assert table.batch_ids() == [-1, 0, 1]
    assert table.latest().count() == 0


def test_totals_jobs_update_their_table(spark, scratch):
    from rollkeep.plans import totals
    from tests.conftest import data_dir

    tables = data_dir("sf0.001")
    once = rows(totals.totals_merge_replace(spark, tables, f"{scratch}/replace"))
    assert rows(totals.totals_merge_replace(spark, tables, f"{scratch}/replace")) == once
    first = rows(totals.totals_merge_accumulate(spark, tables, f"{scratch}/acc"))
    second = rows(totals.totals_merge_accumulate(spark, tables, f"{scratch}/acc"))
    source = rows(totals.customer_rollup(spark, tables))
    key = next(k for k in source if k is not None and source[k][0])
    assert second[key][0] == first[key][0] + source[key][0]
    assert BatchTable(spark, f"{scratch}/acc", ROLLUP_LAYOUT).batch_ids() == [-1, 0, 1]


def test_full_refresh_replaces_the_result_table(spark, scratch):
    from rollkeep.plans import feed
    from tests.conftest import data_dir

    a = rows(feed.archive_and_feed_rollup(spark, data_dir("sf0.001"), f"{scratch}/r"))
    b = rows(feed.archive_and_feed_rollup(spark, data_dir("odd"), f"{scratch}/r"))
    assert rows(BatchTable(spark, f"{scratch}/r", ROLLUP_LAYOUT).latest()) == b != a


@pytest.mark.parametrize("kind", ["latest", "upserted", "accumulated"])
def test_compaction_keeps_every_read_the_same(spark, scratch, source, kind):
    from pyspark.sql import functions as F

    table = BatchTable(spark, f"{scratch}/t", ROLLUP_LAYOUT).create(source.where("customer_id = 1"))

    def read():
        df = table.latest() if kind == "latest" else getattr(table, kind)("customer_id")
        return sorted(map(tuple, df.collect()), key=str)

    for b in range(4):
        table.write(source.withColumn("orders_placed", F.col("orders_placed") + b), b)
        if b == 1:
            before = read()
            assert table.compact(kind, None if kind == "latest" else "customer_id") == 1
            assert read() == before
            assert table.compact(kind, None if kind == "latest" else "customer_id") == 1
            assert read() == before
    expected = read()
    table.compact(kind, None if kind == "latest" else "customer_id")
    assert read() == expected
    table.write(source.where("customer_id = 3"), 4)
    after = read()
    fresh = BatchTable(spark, f"{scratch}/u", ROLLUP_LAYOUT).create(source.where("customer_id = 1"))
    for b in range(4):
        fresh.write(source.withColumn("orders_placed", F.col("orders_placed") + b), b)
    fresh.write(source.where("customer_id = 3"), 4)
    plain = fresh.latest() if kind == "latest" else getattr(fresh, kind)("customer_id")
    assert after == sorted(map(tuple, plain.collect()), key=str)


def test_tables_are_read_under_their_declared_layout(spark, scratch):
    from rollkeep.sources.tables import read_table

    # A totals file written with columns reordered and one extra column.
    spark.createDataFrame([(1.5, 3, 7, 2, "x")], "amount_spent float, products_purchased bigint, customer_id bigint, "
                          "orders_placed bigint, note string").write.parquet(f"{scratch}/customer_totals.parquet")
    df = read_table(spark, scratch, "customer_totals")
    assert df.columns == ["customer_id", "orders_placed", "products_purchased", "amount_spent"]
    assert tuple(df.first()) == (7, 2, 3, 1.5)


def test_reads_open_only_what_follows_the_last_fold(spark, scratch, source):
    table = BatchTable(spark, f"{scratch}/t", ROLLUP_LAYOUT).create()
    opened = []
    for batch in range(9):
        if batch % 3 == 0:
            table.compact("accumulated", "customer_id")
        table.write(source, batch)
        opened.append(len(table.batch_ids()))
    assert max(opened) == 3
    assert rows(table.accumulated("customer_id"))[1] == (18, 27, 36.0)
    table.write(source, 2)  # a rerun of a folded batch
    assert rows(table.accumulated("customer_id"))[1] == (18, 27, 36.0)


def test_a_rerun_wins_whatever_the_clock_says(spark, scratch, source, monkeypatch):
    import time

    table = BatchTable(spark, f"{scratch}/t", ROLLUP_LAYOUT).create()
    table.write(source, 0)
    monkeypatch.setattr(time, "time_ns", lambda: 0)
    for _ in range(10):
        table.write(source.where("customer_id = 3"), 0)
    assert set(rows(table.latest())) == {3}
