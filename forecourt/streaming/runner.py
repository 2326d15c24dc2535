"""Shared streaming job runner that applies each micro-batch to the store exactly once.

Jobs use no watermark because late rows must never be dropped. Any state that a late row could still
update is therefore retained, pruned to the columns that the job needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from forecourt.sources.scratch import scratch_scope
from forecourt.sources.tables import TableStore


def start_job(
    store: TableStore,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch of ``stream``, resuming from the job's checkpoint in the store.

    The job processes all available data and stops, or keeps polling if an ``interval`` such as
    ``"5 minutes"`` is given. The batch id is committed atomically with the batch's writes, so a batch
    that Spark replays after a crash is detected and skipped.
    """
    last_batch_key = f"{name}_last_delivery"

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = store.note(last_batch_key, -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{store.root} holds delivery {last_batch_id} of {name}, but its checkpoint is at {batch_id}"
            )
        if batch_id == last_batch_id:
            # Spark commits aggregation state only if the batch's rows are consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(store.spark), store.atomic():
            process_batch(batch_df)
            store.set_note(last_batch_key, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{store.root}/checkpoints/{name}"
    )
    with _use_disk_state_store(store.spark):
        return writer.trigger(**trigger).foreachBatch(process_batch_once).start()


@contextmanager
def _use_disk_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily use RocksDB to keep unbounded state off the heap. A query retains the provider it started with."""
    conf_key = "spark.sql.streaming.stateStore.providerClass"
    original_provider = spark.conf.get(conf_key)
    spark.conf.set(conf_key, original_provider.replace("HDFSBacked", "RocksDB"))
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_provider)
