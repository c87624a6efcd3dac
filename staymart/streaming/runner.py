"""Shared runner for streaming jobs that write to warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from staymart.sources.scratch import scratch_context
from staymart.sources.warehouse import StoredTable

BATCHES_PER_UPKEEP = 20
# How long a table version remains readable after a stream supersedes it.
RETENTION = timedelta(days=1)


def start_job(
    stream_df: DataFrame,
    table: StoredTable,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
    also: Sequence[StoredTable] = (),
) -> StreamingQuery:
    """Start a `foreachBatch` query, resuming from the checkpoint under the table's location.

    The query stops after processing all available data unless `trigger_interval` is set (e.g.
    '5 minutes'). It periodically compacts `table` and the additional output tables in `also`, and
    expires its own old data.
    """

    @scratch_context()
    def process_batch_with_maintenance(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(batch_df, batch_id)
        if (batch_id + 1) % BATCHES_PER_UPKEEP == 0:
            for output_table in (table, *also):
                output_table.compact()
                output_table.expire(RETENTION)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{table.location}/checkpoint")
        .trigger(**trigger)
        .foreachBatch(process_batch_with_maintenance)
        .start()
    )
