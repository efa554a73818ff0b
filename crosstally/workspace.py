"""Access to a job's input tables and output warehouse."""

from dataclasses import replace
from string import Formatter

from pyspark.sql import DataFrame, SparkSession

from crosstally import schemas
from crosstally.functions.measures import nan_to_null
from crosstally.sources.arrivals import create_file_stream_reader
from crosstally.storage.files import Location, escape_glob
from crosstally.storage.versioned import Snapshot
from crosstally.storage.warehouse import Layer, Warehouse

# Maps each logical table name to its physical name and schema.
TABLES = {
    "cw_data": ("cw_data", schemas.CW_DATA),
    "cw_items": ("cw_sector_dim", schemas.CW_ITEMS),
    "fao_data": ("fao_data", schemas.FAO_DATA),
    "fao_items": ("fao_item_dim", schemas.FAO_ITEMS),
    "fao_categories": ("fao_category_dim", schemas.FAO_CATEGORIES),
    "ipcc_categories": ("ipcc_category_dim", schemas.IPCC_CATEGORIES),
    "countries": ("country_dim", schemas.COUNTRIES),
    "cw_requests": ("cw_requests", schemas.CW_REQUESTS),
    "cw_pages": ("cw_pages", schemas.CW_PAGES),
    "fao_uploads": ("fao_uploads", schemas.FAO_UPLOADS),
    "fao_rows": ("fao_rows", schemas.FAO_ROWS),
}


class Workspace:
    """Provides a job's input tables by logical name, and the warehouse for its output.

    ``workspace["cw_items"]`` returns that table as a DataFrame, with NaN values converted to null. It is read from
    ``<data_dir>/<physical name>.parquet``, a file or directory, unless a load has written a newer version to
    the warehouse. ``data_dir`` is never written to. If no warehouse is given, a one-off warehouse is used.

    Joins to these tables need no broadcast hints. Spark estimates their sizes from the files, broadcasts
    those under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles the others.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
    ):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.warehouse = warehouse or Warehouse.one_off(spark)
        self._registered: dict[str, Snapshot] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return _normalize_nan(self._snapshot(name).read(self.spark), name)

    def supplied_path(self, name: str) -> str | None:
        """Return the table's path under ``data_dir``, or ``None`` if it does not exist."""
        path = f"{self.data_dir}/{TABLES[name][0]}.parquet"
        return path if Location(self.spark, path).exists() else None

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table in ``data_dir`` as a streaming file source."""
        physical_name, schema = TABLES[name]
        if (path := self.supplied_path(name)) is None:
            raise FileNotFoundError(
                f"There is no {physical_name}.parquet in {self.data_dir}."
            )
        # A plain path must be a directory. A glob can match a single file, but would break partition discovery.
        pattern = f"{escape_glob(self.data_dir)}/{{{physical_name}.parquet}}"
        source_path = (
            pattern if Location(self.spark, path).is_file() else escape_glob(path)
        )
        stream_df = (
            create_file_stream_reader(self.spark, files_per_batch)
            .schema(schema)
            .parquet(source_path)
        )
        return _normalize_nan(stream_df.select(schema.names), name)

    def fingerprint(self, name: str) -> str:
        """Return a fingerprint that changes whenever a load or new files modify an input table."""
        snapshot = self._snapshot(name)
        if snapshot.version > 1 or not snapshot.folders:
            return f"version {snapshot.version}"
        return Location(self.spark, snapshot.folders[0]).fingerprint()

    def sql(self, template: str) -> DataFrame:
        """Run a SQL template that references tables with ``{logical name}`` placeholders."""
        return self.spark.sql(
            template, **{name: self[name] for name in _find_referenced_tables(template)}
        )

    def publish_view(self, layer: Layer, name: str, template: str) -> DataFrame:
        """Publish a SQL template as a catalog view over the input tables, and return the view as a DataFrame."""
        query = template.format(
            **{
                table: self.register(table)
                for table in _find_referenced_tables(template)
            }
        )
        return self.warehouse.publish_view(layer, name, query)

    def register(self, name: str) -> str:
        """Register an input table's current snapshot in the catalog, and return its catalog name."""
        physical_name = TABLES[name][0]
        snapshot = self._snapshot(name)
        if self._registered.get(name) != snapshot:
            self.warehouse.register(Layer.SOURCES, physical_name, snapshot)
            self._registered[name] = snapshot
        return self.warehouse.catalog_name(Layer.SOURCES, physical_name)

    def _snapshot(self, name: str) -> Snapshot:
        physical_name, schema = TABLES[name]
        if warehouse_snapshot := self.warehouse.table(
            Layer.SOURCES, physical_name
        ).snapshot():
            return replace(warehouse_snapshot, schema=schema)
        if path := self.supplied_path(name):
            return Snapshot(schema, {0: path})
        raise FileNotFoundError(
            f"There is no {physical_name}.parquet in {self.data_dir}, and none has been loaded."
        )


def _find_referenced_tables(template: str) -> set[str]:
    return {name for _, name, _, _ in Formatter().parse(template) if name}


def _normalize_nan(df: DataFrame, name: str) -> DataFrame:
    return nan_to_null(df) if "value" in TABLES[name][1].names else df
