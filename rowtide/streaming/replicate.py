"""Replicating change topics into keyed serving tables with Structured Streaming.

Each entity runs as its own streaming query: topic source, decode, key
filter, then a ``foreachBatch`` sink that writes the batch's latest row per
key into a :class:`~rowtide.sources.keyed_table.KeyedTable`.  The query's
checkpoint records the offsets of every batch, so a restart continues after
the last committed batch, and a batch that was written but not committed is
rewritten to the same folder with the same rows.  At-least-once delivery into
the keyed table therefore converges to the same content as a batch run.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rowtide.entities import EntitySpec
from rowtide.operators.envelope import change_events, change_rows
from rowtide.sources.keyed_table import KeyedTable


def run_id_for(checkpoint: str) -> str:
    """Folder tag for a checkpoint; batch ids are only unique within one."""
    return hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:16]


def serving_events(messages: DataFrame, entity: EntitySpec, apply_deletes: bool = False) -> DataFrame:
    """Decoded events a serving table is built from, with their log position."""
    if apply_deletes:
        return change_events(messages, entity).select(
            "partition", "offset", "deleted", *entity.columns
        )
    return change_rows(messages, entity).select("partition", "offset", *entity.columns)


def serving_table(
    spark: SparkSession, path: str, entity: EntitySpec, apply_deletes: bool = False, keep: str = "latest"
) -> KeyedTable:
    return KeyedTable(spark, path, entity.key, entity.serving_schema(), apply_deletes, keep)


def start_replication(
    events: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    query_name: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start a streaming query writing ``events`` into ``table``.

    ``available_now`` drains what is there and stops (a bounded, restartable
    run); otherwise the query keeps running on ``processing_time`` triggers.
    """
    run_id = run_id_for(checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch, run_id, batch_id)

    writer = events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_writer(writer: DataStreamWriter, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Start a stream that ends with its input, or one that runs at the interval ``every``."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def await_all(queries: list[StreamingQuery], poll_seconds: float = 0.5) -> None:
    """Wait until every query has drained its input; if one fails, stop the rest and raise.

    Queries are polled in turn, so a failure is noticed while the others
    are still running rather than after them.
    """
    pending = list(queries)
    try:
        while pending:
            for q in list(pending):
                q.awaitTermination(poll_seconds)
                error = q.exception()
                if error is not None:
                    raise error
                if not q.isActive:
                    pending.remove(q)
    except BaseException:
        for q in queries:
            if q.isActive:
                q.stop()
        raise
