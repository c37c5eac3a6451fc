"""Intermediate results materialized on shared storage, where they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sinks.files import UniqueFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    Only a local session may fall back to a temporary directory: on a cluster, it would exist on
    just one node.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return context.getCheckpointDir()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete every :class:`Scratch` that this thread created in the block.

    Results that depend on them must be written before the block ends.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


class Scratch(UniqueFolder):
    """A new directory under the checkpoint directory, for the intermediate tables of one computation.

    As a context manager, or inside a :func:`scratch_scope`, it is deleted when the block ends.
    Otherwise it is retained like a checkpoint, because a DataFrame returned to the caller reads from it.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        super().__init__(spark, get_checkpoint_root(spark), label)
        self._tables = 0
        if scope := _scope.get():
            scope.callback(self.discard)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        self.discard()

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` by writing it to Parquet and reading it back.

        This truncates the lineage, keeps the rows stable across actions and gives the optimizer accurate
        size statistics.
        """
        self._tables += 1
        path = f"{self.path}/{self._tables}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def keep_counted(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Materialize ``df`` like :meth:`keep`, and also return the row count observed during the write."""
        metrics = Observation()
        materialized_df = self.keep(df.observe(metrics, F.count("*").alias("rows")))
        return materialized_df, metrics.get["rows"]
