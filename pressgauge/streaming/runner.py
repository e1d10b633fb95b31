"""Write a stream to a table store with exactly-once semantics.

Spark replays the last micro-batch on restart. Each batch is committed as one release labelled with its batch id,
so a replay is skipped if that release is already committed and rewritten otherwise. The checkpoint is kept in
the store's directory so that the two stay consistent, which means a store supports only one stream.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from pressgauge.operators.ordering import latest_per_key
from pressgauge.sources.store import MOST_APPENDS, Release, TableStore

BatchWriter = Callable[[DataFrame, Release], object]


def start(
    stream_df: DataFrame,
    store: TableStore,
    write_batch: BatchWriter,
    *,
    mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume a streaming query that calls ``write_batch`` with each micro-batch and its transaction.

    ``every`` is the processing-time trigger interval, such as ``"1 minute"``. If omitted, the query processes
    all available input and then stops.
    """

    def write_batch_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if store.has_release(label):
            # Stateful operators commit their state only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.release(label) as txn:
            write_batch(batch_df, txn)

    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{store.folder}/stream-checkpoint"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(write_batch_idempotently).start()


def start_upserts(
    aggregate_df: DataFrame,
    store: TableStore,
    table: str,
    keys: Sequence[str],
    every: str | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregate into a table. Batches append only changed rows, with periodic compaction."""

    def upsert_batch(updates_df: DataFrame, txn: Release) -> None:
        updates_df = updates_df.withColumn("release", lit(txn.number))
        if store.appends(table) + 1 < MOST_APPENDS:
            txn.append(table, updates_df)
        else:
            txn.replace(
                table,
                latest_per_key(updates_df.union(store.read(table)), keys, "release"),
            )

    return start(aggregate_df, store, upsert_batch, mode="update", every=every)


def read_upserts(store: TableStore, table: str, keys: Sequence[str]) -> DataFrame:
    """Return the latest row per key from a table written by :func:`start_upserts`."""
    return latest_per_key(store.read(table), keys, "release").drop("release")
