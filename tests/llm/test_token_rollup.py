from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.bpe import Vocabulary
from tallyhouse.llm.token_rollup import (
    TokenRollup,
    count_tokens,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
)
from tallyhouse.operators.frames import create_local_df
from tallyhouse.sinks import files
from tests.support import get_file_mtimes, rows


@pytest.fixture
def counts(spark):
    return lambda *records: create_local_df(
        spark, records, "source string, lang string, tokenizer string, n_tokens int"
    )


@pytest.fixture
def rollup(spark, tmp_path):
    return TokenRollup(spark, str(tmp_path / "rollup"))


def test_counts_tokens_without_truncation(spark):
    vocabulary = Vocabulary(
        {bytes([value]): value for value in range(256)} | {b"ab": 256}
    )
    records = [
        (1, "web", "en", "abc"),
        (2, None, None, None),
        (None, "web", "de", "ab " * 100_000),
    ]
    documents_df = create_local_df(
        spark, records, "doc_id bigint, source string, lang string, text string"
    )
    counts_df = count_tokens(
        documents_df.withColumns({"tokenizer": F.lit(0), "n_tokens": F.lit("x")}),
        vocabulary,
        "v1",
    )
    assert rows(counts_df) == [
        (None, "web", "de", "v1", 200_000),
        (1, "web", "en", "v1", 2),
        (2, None, None, "v1", 0),
    ]


def test_totals_reflect_inserts_updates_and_deletes(rollup, counts):
    assert rows(rollup.totals()) == []
    page = ("web", "en", "v1", 10)
    book = ("books", "fr", "v1", 500)
    unknown = (None, None, "v1", None)
    rollup.commit(
        build_insert_deltas(counts(page, page, book, unknown, ("web", "en", "v2", 8))),
        1,
    )
    rollup.commit(
        build_update_deltas(
            counts(page, book),
            counts(("web", "en", "v1", 7), ("books", "de", "v1", 490)),
        ),
        2,
    )
    rollup.commit(build_insert_deltas(counts()), 9)
    rollup.commit(build_delete_deltas(counts(page)), 10)
    assert rows(rollup.totals()) == [
        (None, None, "v1", 1, 0),
        ("books", "de", "v1", 1, 490),
        ("web", "en", "v1", 1, 7),
        ("web", "en", "v2", 1, 8),
    ]
    assert ("web", "en", "v1", 2, 17) in rows(rollup.totals(as_of=9))


def test_commit_is_idempotent_and_rejects_out_of_order_batches(
    rollup, counts, tmp_path
):
    deltas_df = build_insert_deltas(counts(("web", "en", "v1", 10)))
    assert [rollup.commit(deltas_df, batch_id) for batch_id in (0, 2)] == [True, True]
    mtimes_before = get_file_mtimes(str(tmp_path))
    assert [rollup.commit(deltas_df, batch_id) for batch_id in (0, 2)] == [False, False]
    with pytest.raises(ValueError, match="comes after batch 2"):
        rollup.commit(deltas_df, 1)
    assert get_file_mtimes(str(tmp_path)) == mtimes_before


def test_retry_after_failed_commit_applies_batch_exactly_once(
    rollup, counts, monkeypatch
):
    def fail_write(*args):
        raise OSError("power cut")

    deltas_df = build_insert_deltas(counts(("web", "en", "v1", 10)))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(files, "create_whole", fail_write)
        rollup.commit(deltas_df, 0)
    assert rows(rollup.totals()) == []
    assert rollup.commit(deltas_df, 0)
    assert rows(rollup.totals()) == [("web", "en", "v1", 1, 10)]


def test_rejects_delete_without_matching_insert(rollup, counts):
    rollup.commit(build_insert_deltas(counts(("web", "en", "v1", 10))), 0)
    with pytest.raises(ValueError, match="never inserted"):
        rollup.commit(build_delete_deltas(counts(("web", "en", "v1", 4))), 1)
    assert (rollup.batches(), rows(rollup.totals())) == (
        [0],
        [("web", "en", "v1", 1, 10)],
    )


def test_streaming_query_commits_micro_batches(spark, rollup, counts, tmp_path):
    input_dir = str(tmp_path / "inbox")
    batch_df = counts(("web", "en", "v1", 10))
    for _ in range(2):
        batch_df.write.mode("append").parquet(input_dir)
        deltas_df = build_insert_deltas(
            spark.readStream.schema(batch_df.schema).parquet(input_dir)
        )
        writer = deltas_df.writeStream.foreachBatch(rollup.commit)
        writer.trigger(availableNow=True).start(
            checkpointLocation=str(tmp_path / "offsets")
        ).awaitTermination()
    assert rows(rollup.totals()) == [("web", "en", "v1", 2, 20)]
