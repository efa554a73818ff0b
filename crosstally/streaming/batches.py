"""Helpers for running streaming queries with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from crosstally.storage.scratch import short_lived_steps
from crosstally.storage.warehouse import Warehouse


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    name: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start the streaming query ``name``, or resume it from its checkpoint in the warehouse.

    The query stops after processing all available input, unless ``every`` sets a trigger interval such as
    ``"1 minute"``. Spark may replay the last batch after a restart, so ``process_batch`` must be idempotent.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_steps():
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.option(
        "checkpointLocation", warehouse.checkpoint_folder(name)
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return (
        writer.foreachBatch(process_batch_with_cleanup)
        .queryName(f"{warehouse.prefix}{name}")
        .start()
    )
