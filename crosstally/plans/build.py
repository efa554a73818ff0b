"""Build all models in dependency order and publish them by layer."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstally.models import core, staging
from crosstally.quality import views
from crosstally.session import run_concurrently
from crosstally.storage.warehouse import Layer, Warehouse
from crosstally.workspace import Workspace


@dataclass(frozen=True)
class Model:
    """A published model: its layer, its materialization (``table`` or ``view``), and a DataFrame that reads from it."""

    layer: Layer
    materialized: str
    rows: DataFrame


def build_models(workspace: Workspace) -> dict[str, Model]:
    """Replace all staging and core tables and all data quality views.

    Each table is computed from its published upstream tables. Failing checks do not stop the build.
    """
    models: dict[str, Model] = {}

    def publish_table(layer: Layer, name: str, df: DataFrame) -> DataFrame:
        models[name] = Model(
            layer, "table", workspace.warehouse.publish_table(layer, name, df)
        )
        return models[name].rows

    cw_totals, fao_totals = staging.get_source_totals(workspace)
    cw, fao = run_concurrently(
        workspace.spark,
        lambda: publish_table(Layer.STAGING, "stg_cw_ipcc_level_1", cw_totals),
        lambda: publish_table(Layer.STAGING, "stg_fao_ipcc_level_1", fao_totals),
    )

    def build_granular_models() -> None:
        joined = publish_table(
            Layer.STAGING,
            "stg_datasets_comparison_granular",
            staging.join_totals(cw, fao),
        )
        publish_table(
            Layer.CORE,
            "datasets_comparison_granular",
            core.build_granular_comparison(joined),
        )

    def build_yearly_models() -> None:
        yearly = publish_table(
            Layer.STAGING,
            "stg_datasets_comparison_aggregated",
            staging.yearly_totals(cw, fao),
        )
        comparison = publish_table(
            Layer.CORE, "datasets_comparison", core.build_yearly_comparison(yearly)
        )
        publish_table(
            Layer.CORE, "datasets_comparison_overview", core.build_overview(comparison)
        )

    def publish_quality_views() -> None:
        for name in views.VIEWS:
            models[name] = Model(Layer.QUALITY, "view", views.publish(workspace, name))

    run_concurrently(
        workspace.spark,
        build_granular_models,
        build_yearly_models,
        publish_quality_views,
    )
    return models


def build_inventory(spark: SparkSession, models: dict[str, Model]) -> DataFrame:
    """Return one row per model, with the row count of its published table or view."""
    counts = run_concurrently(spark, *(model.rows.count for model in models.values()))
    entries = [
        {
            "model": name,
            "layer": model.layer.value,
            "materialized": model.materialized,
            "row_count": count,
        }
        for (name, model), count in zip(models.items(), counts, strict=True)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(entries))


def build_data_dictionary(warehouse: Warehouse, models: Iterable[str]) -> DataFrame:
    """Return catalog metadata for published core models: one row per model at ``position`` 0, and one per column.

    ``filled`` is the model's row count, or the column's non-null count.
    """
    spark, model_dfs = warehouse.spark, []
    for model in models:
        table_name = warehouse.catalog_name(Layer.CORE, model)
        metadata = [(None, None, spark.catalog.getTable(table_name).description)]
        metadata += [
            (column.name, column.dataType, column.description)
            for column in spark.catalog.listColumns(table_name)
        ]
        entries = [
            F.struct(
                F.lit(model).alias("model"),
                F.lit(position).cast("long").alias("position"),
                F.lit(column).cast("string").alias("column_name"),
                F.lit(data_type).cast("string").alias("data_type"),
                F.count(column or "*").alias("filled"),
                F.lit(bool(description and description.strip())).alias("described"),
                F.lit(description).cast("string").alias("description"),
            )
            for position, (column, data_type, description) in enumerate(metadata)
        ]
        model_dfs.append(
            spark.table(table_name)
            .agg(F.array(*entries).alias("entries"))
            .select(F.inline("entries"))
        )
    return reduce(DataFrame.unionByName, model_dfs)
