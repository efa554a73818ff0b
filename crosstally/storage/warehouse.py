"""Warehouse layout and catalog publishing, with one folder and one catalog namespace per layer."""

from dataclasses import dataclass
from enum import StrEnum
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from crosstally.descriptions import DESCRIPTIONS, TableDescription
from crosstally.functions.sql_text import literal_sql
from crosstally.storage.files import Location
from crosstally.storage.scratch import create_scratch_folder
from crosstally.storage.versioned import BUCKET, Snapshot, VersionedTable

DEFAULT_BUCKETS = 64

# Only catalog entries with this ownership property are ever modified. Its value is a table's DDL hash, or "view".
_OWN_ENTRY, _VIEW = "crosstally.declared", "view"


class Layer(StrEnum):
    """Catalog namespaces, from the loaded fact tables to the tables maintained by streaming jobs."""

    SOURCES = "emissions"
    LOADING = "emissions_loading"
    STAGING = "analytics_stg"
    CORE = "analytics"
    QUALITY = "analytics_data_quality"
    LIVE = "analytics_live"


@dataclass(frozen=True)
class Warehouse:
    """Tables under ``root``, published in the catalog as ``<prefix><layer>.<name>``.

    ``buckets`` is the number of hash buckets per incrementally updated table. An update rewrites the affected
    buckets, so aim for about a gigabyte each; increasing the count takes effect on the next update.
    """

    spark: SparkSession
    root: str
    buckets: int = DEFAULT_BUCKETS
    prefix: str = ""

    @classmethod
    def one_off(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared folder, with its own namespaces, that lasts until application exit.

        No later run will update it, so its tables skip the bucketing shuffle: every task writes its own file.
        """
        return cls(
            spark,
            create_scratch_folder(spark).path,
            buckets=1,
            prefix=f"run_{uuid4().hex[:16]}_",
        )

    def table(
        self, layer: Layer, name: str, bucket_by: str | None = None
    ) -> VersionedTable:
        """Return a handle to a table, which may not exist yet. ``bucket_by`` matters only for writes."""
        return VersionedTable(
            self.spark, f"{self.root}/{layer}/{name}", bucket_by, self.buckets
        )

    def checkpoint_folder(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, stored alongside the tables so that they are backed up together."""
        return f"{self.root}/checkpoints/{stream_name}"

    def catalog_name(self, layer: Layer, name: str) -> str:
        """Return the qualified SQL name of a published table or view."""
        return f"{self.prefix}{layer}.{name}"

    def publish_table(self, layer: Layer, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df``, register it in the catalog, and return the catalog table as a DataFrame."""
        table = self.table(layer, name)
        table.replace(df)
        self._create_namespace(layer)
        entry = self.catalog_name(layer, name)
        self._point(
            entry,
            table.path,
            table.snapshot(),
            DESCRIPTIONS.get(name) if layer == Layer.CORE else None,
        )
        return self.spark.table(entry)

    def publish_view(self, layer: Layer, name: str, query: str) -> DataFrame:
        """Create or replace a catalog view, and return it as a DataFrame."""
        self._create_namespace(layer)
        view = self.catalog_name(layer, name)
        self._define_view(view, query)
        return self.spark.table(view)

    def register(
        self, layer: Layer, name: str, snapshot: Snapshot, query: str | None = None
    ) -> str:
        """Register a snapshot, or a ``query`` that references it as ``{table}``, and return the catalog entry's name.

        The switch is atomic for readers. A table's partitions cannot all be relocated atomically, so in that case
        the entry is a view that alternates between two backing tables (a blue-green swap). No files are modified.
        """
        self._create_namespace(layer)
        entry = self.catalog_name(layer, name)
        folder = self.table(layer, name).path
        if query is None and self.buckets == snapshot.buckets == 1:
            self._point(entry, folder, snapshot)
            return entry
        view_ddl = (
            self.spark.sql(f"SHOW CREATE TABLE {entry}").first()[0]
            if self._declared(entry) == _VIEW
            else ""
        )
        standby_table = f"{entry}__b" if f"{entry}__a" in view_ddl else f"{entry}__a"
        self._point(standby_table, folder, snapshot)
        columns = ", ".join(f"`{column}`" for column in snapshot.schema.names)
        self._define_view(
            entry,
            (
                query.format(table=standby_table)
                if query
                else f"SELECT {columns} FROM {standby_table}"
            ),
        )
        return entry

    def _point(
        self,
        table: str,
        table_folder: str,
        snapshot: Snapshot,
        docs: TableDescription | None = None,
    ) -> None:
        """Point an external table at a snapshot, recreating it only if it is partitioned or its DDL has changed."""
        comments = (
            {
                name: f" COMMENT {literal_sql(text)}"
                for name, text in docs.columns.items()
            }
            if docs
            else {}
        )
        columns = (
            f"`{c.name}` {c.dataType.simpleString()}{comments.get(c.name, '')}"
            for c in snapshot.schema
        )
        ddl = f"({', '.join(columns)}) USING parquet" + (
            f" COMMENT {literal_sql(docs.table)}" if docs else ""
        )
        if is_single_folder := len(snapshot.folders) == 1:
            (table_folder,) = snapshot.folders.values()
        else:
            ddl += f" PARTITIONED BY ({BUCKET} int)"
        ddl_hash = sha256(ddl.encode()).hexdigest()
        existing_marker = self._declared(table)
        location = self._location(table_folder)
        if is_single_folder and existing_marker == ddl_hash:
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
            return
        if existing_marker:
            self.spark.sql(
                f"DROP {'VIEW' if existing_marker == _VIEW else 'TABLE'} {table}"
            )
        self.spark.sql(
            f"CREATE TABLE {table} {ddl} LOCATION {location} TBLPROPERTIES ('{_OWN_ENTRY}' = '{ddl_hash}')"
        )
        if len(snapshot.folders) > 1:
            specs = (
                f"PARTITION ({BUCKET} = {n}) LOCATION {literal_sql(path)}"
                for n, path in snapshot.folders.items()
            )
            self.spark.sql(f"ALTER TABLE {table} ADD {' '.join(specs)}")

    def _define_view(self, view: str, query: str) -> None:
        """Create or update a view.

        Existing views use the atomic ``ALTER VIEW``, as Spark runs ``CREATE OR REPLACE VIEW`` as a drop and a create.
        """
        existing_marker = self._declared(view)
        if existing_marker == _VIEW:
            self.spark.sql(f"ALTER VIEW {view} AS {query}")
            return
        if existing_marker:
            self.spark.sql(f"DROP TABLE {view}")
        self.spark.sql(
            f"CREATE VIEW {view} TBLPROPERTIES ('{_OWN_ENTRY}' = '{_VIEW}') AS {query}"
        )

    def _declared(self, entry: str) -> str | None:
        if not self.spark.catalog.tableExists(entry):
            return None
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {entry}").collect())
        if _OWN_ENTRY not in properties:
            raise ValueError(
                f"{entry} exists and was not published from a warehouse; choose another prefix."
            )
        return properties[_OWN_ENTRY]

    def _create_namespace(self, layer: Layer) -> None:
        location = self._location(f"{self.root}/{layer}")
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.prefix}{layer} LOCATION {location}"
        )

    def _location(self, path: str) -> str:
        return literal_sql(Location(self.spark, path).qualified())
