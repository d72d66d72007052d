"""Streaming deduplication.

First-row-wins per key (the cleaning rule) is a streaming aggregation that
keeps, per key, the row with the lowest log position.  Its state lives in the
query's state store, checkpointed with the query, so a key seen once stays
decided across batches and restarts; with the RocksDB provider the state is
kept on local disk with changelog checkpoints instead of executor memory.
Taking the lowest position, not the first row a batch happens to contain,
makes the result independent of file order and batch boundaries.

State grows with the number of keys.  Where repeats only arrive within a
bounded time, :func:`drop_repeats_within` bounds the state with an
event-time watermark instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless a provider is already chosen.

    The provider is fixed in a query's checkpoint when the query first runs.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def first_rows(events: DataFrame, key: str, order: Sequence[str] = ("offset", "partition")) -> DataFrame:
    """Per key, the row with the lowest ``order``; works on batch and stream input.

    On a stream run it in update mode: each batch emits the keys it touched
    with their first row so far.
    """
    others = [c for c in events.columns if c != key]
    picked = F.min_by(F.struct(*others), F.struct(*[F.col(c) for c in order]))
    return (
        events.groupBy(key)
        .agg(picked.alias("_row"))
        .select(key, *[F.col(f"_row.{c}").alias(c) for c in others])
        .select(*events.columns)
    )


def drop_repeats_within(
    events: DataFrame, event_time: str, delay: str, columns: Sequence[str]
) -> DataFrame:
    """Drop rows repeating ``columns`` within the watermark ``delay`` of ``event_time``.

    State for a row is dropped once the watermark passes its event time plus
    ``delay``, so memory stays bounded by the rows of that time span.
    """
    return events.withWatermark(event_time, delay).dropDuplicatesWithinWatermark(list(columns))


def start_first_rows(
    events: DataFrame, key: str, table, checkpoint: str, order: Sequence[str] = ("offset", "partition")
):
    """Stream the first row per key of ``events`` into a first-row keyed table.

    The stateful aggregation decides the first row per key across batches and
    restarts; each batch's touched keys are written to ``table`` (a
    :class:`~rowtide.sources.keyed_table.KeyedTable` with ``keep="first"``),
    which is idempotent on replay.  Returns the started query (bounded run).
    """
    from rowtide.streaming.replicate import run_id_for

    run_id = run_id_for(checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch, run_id, batch_id)

    return (
        first_rows(events, key, order)
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
