from __future__ import annotations

from datetime import datetime
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import ConcurrentLoadError
from tallyhouse.operators.frames import create_local_df
from tallyhouse.session import run_concurrently
from tallyhouse.sinks.day_table import WriteResult
from tallyhouse.sinks.folded_table import MAX_PARTS, IncrementalAggregateTable
from tallyhouse.sinks.releases import Draft
from tallyhouse.sinks.run_log import LogEntry, RunLog
from tallyhouse.sinks.scratch import Scratch, get_checkpoint_root
from tallyhouse.sinks.warehouse import Fact
from tallyhouse.sources.schemas import INT, TEXT, build_schema
from tests.support import get_file_mtimes, rows

NOTES = Fact("notes", build_schema(date_id=INT, note=TEXT))


@pytest.fixture
def notes(spark):
    return lambda *records: create_local_df(spark, records, NOTES.schema)


def test_day_table_overwrites_only_given_partitions(warehouse, notes):
    table = warehouse.fact(NOTES)
    assert rows(table.read()) == []
    assert table.append(notes((1, "a"), (2, "b"), (3, "c"))) == WriteResult(
        3, {1, 2, 3}
    )
    first_partition_mtimes = get_file_mtimes(f"{table.path}/date_id=1")

    assert table.replace_days(notes((2, "x"), (2, "y"))) == WriteResult(2, {2})
    assert table.replace_days(notes()) == WriteResult(0, set())
    table.clear_day(3)
    assert rows(table.read()) == [(1, "a"), (2, "x"), (2, "y")]
    assert rows(table.read([1, 3, 9])) == [(1, "a")]
    assert get_file_mtimes(f"{table.path}/date_id=1") == first_partition_mtimes


def test_append_does_not_commit_files_from_aborted_write(warehouse, notes):
    table = warehouse.fact(NOTES)
    orphaned_task_dir = f"{table.path}/_temporary/0/task_202501150000_0001_m_000000"
    notes((1, "never committed")).write.partitionBy("date_id").parquet(
        orphaned_task_dir
    )
    table.append(notes((1, "a")))
    assert rows(table.read()) == [(1, "a")]


def test_small_parts_are_compacted_without_rewriting_large_part(spark, warehouse):
    store = warehouse.store("sums")
    table = IncrementalAggregateTable(
        store, lambda df: df.groupBy("id").agg(F.sum("n").alias("n"))
    )
    table.add(spark.range(100).withColumn("n", F.lit(0)), "large")
    (large_part_dir,) = store.latest().folders("parts")
    for batch_id in [*range(MAX_PARTS), MAX_PARTS - 1]:
        table.add(spark.range(1).withColumn("n", F.lit(1)), str(batch_id))
    assert rows(table.read()) == [(0, MAX_PARTS), *((i, 0) for i in range(1, 100))]
    assert (
        large_part_dir in store.latest().folders("parts")
        and store.latest().row_count("parts") == 101
    )


def test_draft_is_invisible_until_published(spark, warehouse):
    store = warehouse.store("numbers")
    draft = Draft(store.latest())
    draft.write("a", spark.range(2))
    draft.write("b", spark.range(0))
    assert store.latest().tables == {}

    draft.publish(reason="test")
    latest = store.latest()
    assert (rows(latest.read("a")), rows(latest.read("b")), latest.notes) == (
        [(0,), (1,)],
        [],
        {"reason": "test"},
    )


def test_settled_rows_are_retained_without_rewrite(spark, warehouse):
    store = warehouse.store("numbers")
    for start in (0, 10):
        with Draft(store.latest()) as draft:
            draft.write(
                "a", spark.range(start, start + 2), settled=F.col("id") == start
            )
            draft.publish()
    assert rows(store.latest().read("a")) == [(0,), (10,), (11,)]
    assert rows(store.latest().read_live("a")) == [(11,)]
    assert store.latest().row_count("a") == 3
    assert rows(store.release(1).read("a")) == [(0,), (1,)]


def test_only_superseded_live_rows_are_eligible_for_retention_cleanup(spark, warehouse):
    store = warehouse.store("numbers")
    for start in (0, 10, 20):
        with Draft(store.latest()) as draft:
            draft.write(
                "a", spark.range(start, start + 2), settled=F.col("id") == start
            )
            draft.publish()
    assert rows(spark.read.parquet(*store.superseded_folders())) == [(1,)]
    assert store.superseded_folders(keep=3) == []


def test_conflicting_concurrent_load_is_rejected_and_rolled_back(spark, warehouse):
    store = warehouse.store("numbers")
    stale_draft = Draft(store.latest())
    warehouse.update("numbers", lambda existing_df: spark.range(1))
    published_mtimes = get_file_mtimes(store.root)

    with pytest.raises(ConcurrentLoadError), stale_draft:
        stale_draft.write("numbers", spark.range(5))
        stale_draft.publish()
    assert rows(warehouse.table("numbers")) == [(0,)]
    assert get_file_mtimes(store.root) == published_mtimes


def test_error_after_publish_does_not_roll_back_release(spark, warehouse):
    with pytest.raises(KeyError), Draft(warehouse.store("numbers").latest()) as draft:
        draft.write("numbers", spark.range(1))
        draft.publish().read("no such table")
    assert rows(warehouse.table("numbers")) == [(0,)]


def test_run_log_timestamps_entries_with_injected_clock(cluster_like_spark, tmp_path):
    now = datetime(2025, 3, 9, 2, 30, 5)
    log = RunLog(cluster_like_spark, str(tmp_path / "log"), clock=lambda: now)
    assert rows(log.read()) == []
    log.record(
        LogEntry("a", "SUCCESS", 3, "fine"),
        LogEntry("b", "FAILED", error_message="no", day_only=True),
    )
    assert rows(log.read()) == [
        ("a", now, 3, "SUCCESS", None, "fine", now),
        ("b", datetime(2025, 3, 9), 0, "FAILED", "no", None, now),
    ]


def test_run_log_preserves_all_concurrent_appends(spark, warehouse):
    run_concurrently(
        spark,
        (
            partial(warehouse.run_log.record, LogEntry("job", "SUCCESS", i))
            for i in range(12)
        ),
    )
    assert rows(warehouse.run_log.read(), "records_processed") == [
        (i,) for i in range(12)
    ]


def test_scratch_space_uses_checkpoint_root_and_removes_only_its_own_dir(spark):
    with Scratch(spark, "test") as scratch:
        materialized_df, count = scratch.keep_counted(spark.range(3))
        assert (rows(materialized_df), count) == ([(0,), (1,), (2,)], 3)
    scratch_dir = Path(scratch.path.removeprefix("file:"))
    assert scratch.path.startswith(get_checkpoint_root(spark))
    assert scratch_dir.parent.exists() and not scratch_dir.exists()


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_checkpoint_root(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "/shared/"}, sparkContext=context
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))
