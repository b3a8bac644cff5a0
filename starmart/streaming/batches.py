"""Write a stream to a stored table in micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starmart.storage.tables import StoredTable


def start_table_stream(
    stream: DataFrame,
    table: StoredTable,
    apply_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start the query with a trigger interval such as "5 minutes", or `availableNow` if None.

    The checkpoint is stored in the table's folder so that the two always move together. It is
    valid for a single generation of the table.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    generation = table.versions.generation()
    checkpoint_dir = f"_stream-{generation}" if generation else "_stream"
    return (
        stream.writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", f"{table.versions.path}/{checkpoint_dir}")
        .trigger(**trigger)
        .start()
    )
