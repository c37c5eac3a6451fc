"""Read incoming files as a stream and run a feed on it."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sinks import Warehouse
from tallyhouse.sources.schemas import SOURCE_SCHEMAS


class Feed(Protocol):
    """Incrementally updates a warehouse table. ``name`` identifies its checkpoint."""

    name: str
    warehouse: Warehouse

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the table. Must be idempotent."""

    def read(self) -> DataFrame:
        """Return the current contents of the table."""


def read_source_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``path`` using the source table's schema."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table_name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def batch_name(batch_df: DataFrame, batch_id: int) -> str:
    """Return a batch name that is stable across replays. Batch ids alone restart at 0 if the checkpoint is lost."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return f"{query_id or 'direct'}-{batch_id}"


def start(
    feed: Feed, stream_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start the feed's streaming query, resuming from its checkpoint.

    With a trigger interval such as ``"5 minutes"``, it runs until stopped; otherwise, it processes all
    available data and stops. The checkpoint is stored in the warehouse, alongside the tables it tracks.
    """
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    writer = stream_df.writeStream.foreachBatch(feed.store).trigger(**trigger)
    return writer.option(
        "checkpointLocation", f"{feed.warehouse.root}/checkpoints/{feed.name}"
    ).start()


def drain(feed: Feed, stream_df: DataFrame) -> None:
    """Process all available data, then stop. Raises if a batch fails."""
    start(feed, stream_df).awaitTermination()
