"""A result table maintained incrementally from an append-only stream, including arbitrarily late data.

Late rows must not be dropped, so no watermark could ever evict state from Spark's state store. State is kept in
a table of partial sums instead, which uses no executor memory and scales with warehouse storage. Each batch
writes only its own partial sums and the results they affect.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.storage.logs import BatchLogTable, KeyedLog
from crosstally.storage.scratch import materialize
from crosstally.storage.warehouse import Layer, Warehouse
from crosstally.streaming.batches import start_foreach_batch


@dataclass(frozen=True)
class LiveTable:
    """Definition of an incremental aggregation over a stream.

    ``tally`` aggregates rows by ``grain`` into counts and sums that are additive across batches, and ``summarize``
    derives the result from them. Results are replaced by key, using the first column of ``grain``.
    """

    name: str
    grain: tuple[str, ...]
    tally: Callable[[DataFrame], DataFrame]
    summarize: Callable[[DataFrame], DataFrame]

    def run(
        self, stream_df: DataFrame, warehouse: Warehouse, every: str | None = None
    ) -> DataFrame:
        """Start or resume the streaming query over ``stream_df``, and return the result once it terminates."""
        start_foreach_batch(
            stream_df,
            partial(self.add, warehouse=warehouse),
            warehouse,
            self.name,
            every,
        ).awaitTermination()
        result_log = self._result(warehouse)
        if result_log.exists():
            return result_log.read()
        return self.summarize(
            self.tally(warehouse.spark.createDataFrame([], stream_df.schema))
        )

    def add(self, batch_df: DataFrame, batch_id: int, warehouse: Warehouse) -> None:
        """Add a micro-batch to the partial sums exactly once, and update the affected results.

        The batch ID is committed atomically with the sums, so a batch replayed after a restart is detected.
        """
        state_table = BatchLogTable(warehouse, Layer.LIVE, f"{self.name}_sums")
        result_log = self._result(warehouse)
        snapshot = state_table.snapshot()
        if snapshot is None:
            state_table.append(self.tally(batch_df), self._combine, batch_id)
            result_log.record(self.summarize(state_table.read()))
        elif batch_id < snapshot.batch_id:
            raise RuntimeError(
                f"{self.name} is ahead of its stream's checkpoint; restore the two together."
            )
        else:
            batch_sums = materialize(self.tally(batch_df))
            if batch_id > snapshot.batch_id:
                state_table.append(batch_sums, self._combine, batch_id)
            result_log.record(
                self.summarize(
                    self._combine(
                        state_table.read_matching(batch_sums.select(self.grain[0]))
                    )
                ),
                batch_sums,
            )
        result_log.publish()

    def _result(self, warehouse: Warehouse) -> KeyedLog:
        return KeyedLog(warehouse, Layer.LIVE, self.name, self.grain[0])

    def _combine(self, partial_sums: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(name).alias(name)
            for name in partial_sums.columns
            if name not in self.grain
        ]
        return partial_sums.groupBy(*self.grain).agg(*sum_exprs)
