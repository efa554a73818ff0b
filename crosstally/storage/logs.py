"""Log-structured tables whose write cost scales with the batch size rather than the table size."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.operators.joins import join_null_safe
from crosstally.storage.versioned import Snapshot, VersionedTable
from crosstally.storage.warehouse import Layer, Warehouse

# Number of folders in a tier compacted into one folder of the next tier, so each row is rewritten O(log n) times.
COMPACTION_BATCH_SIZE = 8

_RUN, _IS_ENTRY = "log_run", "is_log_entry"


class BatchLogTable(VersionedTable):
    """A table with one folder per recent batch, keyed by the version that wrote it."""

    def __init__(self, warehouse: Warehouse, layer: Layer, name: str):
        super().__init__(warehouse.spark, warehouse.table(layer, name).path)

    def append(
        self,
        df: DataFrame,
        compact: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Append ``df`` as a new folder. When recent folders are compacted, ``compact`` is applied to their rows."""
        current = self.snapshot() or Snapshot(df.schema, {}, version=0)
        version, span = current.version + 1, 1
        while version % (span * COMPACTION_BATCH_SIZE) == 0:
            span *= COMPACTION_BATCH_SIZE
        retained = {
            v: folder for v, folder in current.folders.items() if v <= version - span
        }
        if span > 1:
            df = compact(
                current.read(
                    self.spark, current.folders.keys() - retained.keys()
                ).unionByName(df)
            )
        self._commit(
            Snapshot(
                df.schema,
                retained | {version: self._write(df, 1)[0]},
                1,
                version,
                batch_id,
            )
        )

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows that match a row of ``keys_df``, skipping files outside its first column's min/max range."""
        df = self.read()
        leading_key = F.col(keys_df.columns[0])
        min_key, max_key = (
            keys_df.agg(F.min(leading_key), F.max(leading_key)).toArrow().columns
        )
        in_range = (
            leading_key.between(min_key[0].as_py(), max_key[0].as_py())
            | leading_key.isNull()
        )
        return join_null_safe(
            df.filter(in_range), keys_df.distinct(), keys_df.columns, "left_semi"
        )


class KeyedLog:
    """A log in which the latest write for a key supersedes all earlier entries for that key."""

    def __init__(self, warehouse: Warehouse, layer: Layer, name: str, *keys: str):
        self.warehouse = warehouse
        self.layer = layer
        self.name = name
        self.keys = list(keys)
        self.table = BatchLogTable(warehouse, layer, name)

    def exists(self) -> bool:
        return self.table.exists()

    def record(
        self, entries: DataFrame, emptied: DataFrame | None = None
    ) -> "KeyedLog":
        """Upsert ``entries``, whose keys must be non-null. Idempotent.

        Keys in ``emptied`` get a tombstone, which clears their earlier entries even if they have no new ones.
        """
        current = self.table.snapshot()
        df = entries.withColumn(_IS_ENTRY, F.lit(True))
        if current and emptied is not None:
            df = df.unionByName(
                emptied.select(self.keys).distinct(), allowMissingColumns=True
            )
        self.table.append(
            df.withColumn(_RUN, F.lit(current.version if current else 0)),
            self._last_runs,
        )
        return self

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the current entries, optionally filtered to the keys in ``keys_df``, which may omit some key columns."""
        if keys_df is None:
            df = self.table.read()
        else:
            df = self.table.read_matching(
                keys_df.select([key for key in self.keys if key in keys_df.columns])
            )
        if len(self.table.snapshot().folders) > 1:
            df = self._last_runs(df)
        return df.filter(_IS_ENTRY).drop(_RUN, _IS_ENTRY)

    def publish(self) -> None:
        """Publish the current entries as a catalog view."""
        current = self.table.snapshot()
        columns = ", ".join(
            name for name in current.schema.names if name not in (_RUN, _IS_ENTRY)
        )
        query = f"SELECT {columns} FROM ({self._last_runs_sql()}) WHERE {_IS_ENTRY}"
        self.warehouse.register(self.layer, self.name, current, query)

    def _last_runs(self, df: DataFrame) -> DataFrame:
        latest_runs = df.groupBy(self.keys).agg(F.max(_RUN).alias(_RUN))
        return join_null_safe(df, latest_runs, latest_runs.columns, "left_semi")

    def _last_runs_sql(self) -> str:
        keys_sql = ", ".join(self.keys)
        latest_runs_sql = f"SELECT {keys_sql}, max({_RUN}) AS {_RUN} FROM {{table}} GROUP BY {keys_sql}"
        return f"SELECT * FROM {{table}} SEMI JOIN ({latest_runs_sql}) USING ({keys_sql}, {_RUN})"
