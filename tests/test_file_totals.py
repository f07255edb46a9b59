"""Running totals after every landed file when one micro-batch takes several, against plain counts.

The feed lines are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql.utils import StreamingQueryException

from rollkeep.streaming import maintain, sources
from tests.test_kept_rollups import made_up_files, parsed, totals
from tests.test_streaming import by_batch, land

# The last file has no line rows.
FILES = [*made_up_files(7), ["", "cut {"]]


def totals_of(files):
    return totals(o for o in parsed(files) if isinstance(o.get("order_id"), (int, type(None))))


STATES = [totals_of(FILES[:k + 1]) for k in range(len(FILES))]
TOUCHED = [set(totals_of([lines])) for lines in FILES]


def micro_batches(spark, root):
    return spark.read.format("binaryFile").load(f"{root}/checkpoint/commits").count()


@pytest.mark.parametrize("order_count", ["exact", "estimate"])
def test_touched_customers_get_their_totals_after_each_file(spark, scratch, order_count):
    # The second run goes on from the first, with an order that both have.
    for upto in (3, len(FILES)):
        land(f"{scratch}/in", FILES[:upto])
        table = maintain.maintain_upsert(
            sources.landed_lines(spark, f"{scratch}/in", 4), f"{scratch}/job", order_count, compact_every=None, rows_of=sources.line_rows)
    found = by_batch(table)
    assert [found.get(b, {}) for b in range(len(FILES))] == [{c: STATES[b][c] for c in TOUCHED[b]} for b in range(len(FILES))]
    assert table.last_batch() == len(FILES) - 1
    assert micro_batches(spark, f"{scratch}/job") == 3


def test_all_customers_are_written_after_each_file(spark, scratch):
    land(f"{scratch}/in", FILES)
    feed = sources.landed_lines(spark, f"{scratch}/in", 3)
    table = maintain.maintain_snapshot(feed, f"{scratch}/job", "exact", slots=None, rows_of=sources.line_rows)
    found = by_batch(table)
    assert [found.get(b, {}) for b in range(len(FILES))] == STATES
    newest = maintain.maintain_snapshot(feed, f"{scratch}/newest", rows_of=sources.line_rows)
    assert {r.customer_id: tuple(r)[1:] for r in newest.latest().collect()} == STATES[-1]
    assert micro_batches(spark, f"{scratch}/job") == 3


def test_a_micro_batch_that_runs_again_changes_nothing(spark, scratch, monkeypatch):
    land(f"{scratch}/in", FILES)
    feed = sources.landed_lines(spark, f"{scratch}/in", 4)
    write, failures = maintain.BatchTable.write, ["made by the test"]

    def fail_once(self, rows, batch_id, *args, **options):
        write(self, rows, batch_id, *args, **options)
        if batch_id == 7 and failures:
            raise RuntimeError(failures.pop())

    monkeypatch.setattr(maintain.BatchTable, "write", fail_once)
    with pytest.raises(StreamingQueryException):
        maintain.maintain_upsert(feed, f"{scratch}/job", rows_of=sources.line_rows)
    assert not failures
    table = maintain.maintain_upsert(feed, f"{scratch}/job", compact_every=1, rows_of=sources.line_rows)
    assert {r.customer_id: tuple(r)[1:] for r in table.upserted("customer_id").collect()} == STATES[-1]
