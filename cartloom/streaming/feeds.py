"""Read request logs as streams and commit their micro-batches exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from cartloom.distributed.joins import union_all
from cartloom.schemas import REQUEST_LOGS
from cartloom.sources.scratch import checkpoint, short_lived_scratch
from cartloom.sources.store import Commit, Store, empty_dataframe


@dataclass(frozen=True)
class Feeds:
    """A streaming file source and its trigger settings, with one subfolder of Parquet files per request log.

    Without an ``interval``, a job processes the available files and returns; with one, it keeps polling. Jobs use no
    watermark: each persists its state in its target, so late data is never dropped.
    """

    folder: str
    files_per_batch: int = 1000
    interval: timedelta | None = None

    def read(self, spark: SparkSession, log_name: str) -> DataFrame:
        reader = spark.readStream.schema(REQUEST_LOGS[log_name]).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.parquet(f"{self.folder}/{log_name}")

    def follow(
        self,
        name: str,
        stream: DataFrame,
        store: Store,
        process_batch: Callable[[DataFrame, Commit], None],
        decode: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    ) -> None:
        """Run the stream, passing each decoded micro-batch to ``process_batch`` and committing its writes.

        The batch id is committed with the writes, so a committed batch that Spark replays after a restart is skipped.
        """
        if store.notes.get("stream", name) != name:
            raise ValueError(
                f"{store.folder} holds the state of {store.notes['stream']}; {name} needs its own target"
            )

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            if batch_id > store.notes.get("last_batch", -1):
                with short_lived_scratch(), store.commit() as commit:
                    process_batch(checkpoint(decode(batch)), commit)
                    commit.notes.update(stream=name, last_batch=batch_id)

        writer = stream.writeStream.foreachBatch(commit_batch)
        if self.interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{self.interval // timedelta(milliseconds=1)} milliseconds"
            )
        writer.option(
            "checkpointLocation", f"{store.folder}/_checkpoint"
        ).start().awaitTermination()
        if "last_batch" not in store.notes:
            # Process an empty batch so that the output tables exist even if the feed has no files.
            with store.commit() as commit:
                process_batch(
                    decode(empty_dataframe(store.spark, stream.schema)), commit
                )


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union several streams so that one commit covers them all. Use ``demultiplex_batch`` to split a batch again."""
    return union_all(
        stream.select(struct("*").alias(name)) for name, stream in streams.items()
    )


def demultiplex_batch(batch: DataFrame, stream_name: str) -> DataFrame:
    return batch.where(col(stream_name).isNotNull()).select(f"{stream_name}.*")
