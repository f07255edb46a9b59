"""Numbering landed files in (landed_at, file_name) order."""

from __future__ import annotations

import datetime as dt
import random

from rollkeep.plans.feed import file_batches
from rollkeep.sources.layout import FEED_LAYOUT


def test_files_are_numbered_by_landing_then_name(spark):
    rng = random.Random(5)
    start = dt.datetime(2026, 3, 1)
    files = []
    for i in range(60):
        # Several files share a landing time; hours are skipped at random.
        landed = start + dt.timedelta(minutes=rng.choice([0, 0, 7, 61, 62, 180, 600]) + (i // 6) * 90)
        files.append((f"landing/f{rng.randint(0, 10**6):07d}-{i}.json", landed))
    rows = [(name, n, landed, "{}") for name, landed in files for n in range(1, rng.randint(1, 3) + 1)]
    got = {r.file_name: r.batch_id for r in file_batches(spark.createDataFrame(rows, FEED_LAYOUT)).collect()}
    expected = {name: i for i, (name, _) in enumerate(sorted(files, key=lambda f: (f[1], f[0])))}
    assert got == expected


def test_running_total_in_blocks(spark):
    from rollkeep.operators.rollups import running_total

    values = [(i, (i * 7) % 5) for i in range(0, 2600, 3)]
    df = spark.createDataFrame(values, "k bigint, v bigint")
    got = {r.k: r.total for r in running_total(df, "k", "v", "total", block=100).collect()}
    acc, expected = 0, {}
    for k, v in values:
        acc += v
        expected[k] = acc
    assert got == expected
