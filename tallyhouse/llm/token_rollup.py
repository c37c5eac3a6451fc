"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

Totals are additive, so a batch only has to add its inserts and subtract its deletes. Its cost
scales with the batch size and the number of groups, not the size of the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.llm import bpe
from tallyhouse.operators.frames import create_empty_df
from tallyhouse.sinks import files

GROUP_COLUMNS = ("source", "lang", "tokenizer")

_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_documents bigint, n_tokens bigint"
)


def count_tokens(
    documents: DataFrame, vocabulary: bpe.Vocabulary, version: str
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``lang``, ``tokenizer`` version and full-text ``n_tokens``.

    A null or empty text has 0 tokens.
    """
    encoded = bpe.encode(
        documents.select("doc_id", "source", "lang", "text"), vocabulary
    )
    n_tokens = F.size("token_ids").cast("bigint")
    return encoded.select(
        "doc_id",
        "source",
        "lang",
        F.lit(version).alias("tokenizer"),
        n_tokens.alias("n_tokens"),
    )


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Return positive deltas for inserted documents. Rows are not deduplicated, and a null token count is 0."""
    return _to_signed_deltas(counts, 1)


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Return negative deltas for deleted documents, given the counts they were inserted with."""
    return _to_signed_deltas(counts, -1)


def build_update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return deltas that replace old counts with new ones. The source, language or tokenizer may also change."""
    return build_delete_deltas(before).unionByName(build_insert_deltas(after))


def _to_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    return counts.select(
        *(F.col(name).cast("string") for name in GROUP_COLUMNS),
        F.lit(sign).cast("bigint").alias("n_documents"),
        (sign * F.coalesce(F.col("n_tokens").cast("bigint"), F.lit(0))).alias(
            "n_tokens"
        ),
    )


class TokenRollup:
    """Versioned token totals stored under one directory. Concurrent writers are not supported.

    Each batch writes a new snapshot and then creates a commit marker named after its id. Readers see the
    previous snapshot until the marker exists; after that, replaying the batch is a no-op.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._spark = spark
        self._totals = f"{base_dir}/totals"
        self._commits = f"{base_dir}/commits"

    def batches(self) -> list[int]:
        """Return the committed batch ids in ascending order."""
        return sorted(map(int, files.list_names(self._spark, self._commits)))

    def totals(self, as_of: int | None = None) -> DataFrame:
        """Return ``n_documents`` and ``n_tokens`` per group from the latest snapshot, up to batch ``as_of`` if given.

        A null source or language forms its own group. Groups whose documents were all deleted are omitted.
        """
        batch_ids = [
            batch_id
            for batch_id in self.batches()
            if as_of is None or batch_id <= as_of
        ]
        if not batch_ids:
            return create_empty_df(self._spark, StructType.fromDDL(_TOTALS_SCHEMA))
        snapshot_name = files.read_text(self._spark, f"{self._commits}/{batch_ids[-1]}")
        return self._spark.read.schema(_TOTALS_SCHEMA).parquet(
            f"{self._totals}/{snapshot_name}"
        )

    def commit(self, deltas: DataFrame, batch_id: int) -> bool:
        """Idempotently apply a possibly empty batch of deltas. Return whether the batch was newly committed.

        Batch ids must increase, as they do in ``foreachBatch``, which accepts this method as its callback. A batch
        that subtracts more than a group contains raises ``ValueError`` and leaves the totals unchanged.
        """
        committed_ids = self.batches()
        if batch_id in committed_ids:
            return False
        if committed_ids and batch_id < committed_ids[-1]:
            raise ValueError(
                f"Batch {batch_id} comes after batch {committed_ids[-1]} was committed"
            )

        totals = (
            self.totals()
            .unionByName(deltas.select(*GROUP_COLUMNS, "n_documents", "n_tokens"))
            .groupBy(*GROUP_COLUMNS)
            .agg(
                F.sum("n_documents").alias("n_documents"),
                F.sum("n_tokens").alias("n_tokens"),
            )
            .filter("n_documents != 0 OR n_tokens != 0")
        )
        snapshot_dir = files.UniqueFolder(
            self._spark, self._totals, f"batch-{batch_id}"
        )
        try:
            totals.write.parquet(snapshot_dir.path)
            snapshot = self._spark.read.schema(_TOTALS_SCHEMA).parquet(
                snapshot_dir.path
            )
            if invalid_row := snapshot.filter(
                "n_documents <= 0 OR n_tokens < 0"
            ).first():
                raise ValueError(
                    f"Batch {batch_id} deletes counts that were never inserted: {invalid_row}"
                )
        except Exception:
            snapshot_dir.discard()
            raise
        files.create_whole(
            self._spark,
            self._commits,
            str(batch_id),
            snapshot_dir.path.rpartition("/")[2],
        )
        return True
