"""Track corrections: an export uploaded under an existing file name becomes the next generation of that file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally import codes
from crosstally.loads import fao
from crosstally.loads.history import MIN_VALUE_CHANGE
from crosstally.operators.crowds import repartition_by_size
from crosstally.operators.joins import join_null_safe, prevent_large_broadcast
from crosstally.operators.merge import UPDATED_AT
from crosstally.operators.ordered import link_versions
from crosstally.operators.year_masks import year_block
from crosstally.session import run_concurrently
from crosstally.storage.logs import KeyedLog
from crosstally.storage.scratch import materialize
from crosstally.storage.warehouse import Layer, Warehouse
from crosstally.workspace import Workspace

# Target number of values compared per task. Each task holds one in-memory entry per key.
COMPARED_PER_TASK = 500_000

_FILE_KEYS = ["bucket_name", "file_name"]
_LOG_ENTRY_SCHEMA = """upload_id bigint, bucket_name string, file_name string, generation bigint, status string,
    corrects bigint, added bigint, changed bigint, left_behind bigint"""


def load(workspace: Workspace, uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Load ``uploads`` from their parsed ``lines``, log their generations, and return their outcomes. Idempotent.

    Late-arriving uploads are inserted in timestamp order, and subsequent log entries are updated.
    """
    exports = fao.transform(lines)
    arrival_log, value_log = (
        _open_log(workspace.warehouse, name)
        for name in ("fao_arrivals", "fao_uploaded_figures")
    )
    statuses = exports.outcomes.select(
        F.col("file_id").alias("upload_id"), UPDATED_AT, "status"
    )
    files = uploads.select("upload_id", *_FILE_KEYS).distinct()
    run_concurrently(
        workspace.spark,
        lambda: fao.load_uploaded(workspace, exports),
        lambda: arrival_log.record(files.join(statuses, "upload_id")),
        lambda: value_log.record(
            exports.rows().selectExpr(
                "file_id AS upload_id", *fao.MERGE_RULE.keys, "value"
            )
        ),
    )
    versions = _assign_generations(
        materialize(
            join_null_safe(
                arrival_log.read(),
                files.select(_FILE_KEYS).distinct(),
                _FILE_KEYS,
                "left_semi",
            )
        )
    )
    changes = materialize(
        join_null_safe(
            versions,
            read_generation_log(workspace.warehouse),
            ["upload_id", "generation", "corrects"],
            "left_anti",
        )
    )
    entries = changes.join(
        _diff_corrections(changes.filter("corrects IS NOT NULL"), value_log),
        "upload_id",
        "left",
    )
    _open_log(workspace.warehouse, "fao_generations").record(entries).publish()
    return exports.outcomes


def read_generation_log(warehouse: Warehouse) -> DataFrame:
    """Return one row per upload with its generation, status and diff against the loaded upload it ``corrects``.

    ``added`` counts keys only in the new upload. ``left_behind`` counts keys only in the old one; these stay stored.
    """
    log = _open_log(warehouse, "fao_generations")
    return (
        log.read()
        if log.exists()
        else warehouse.spark.createDataFrame([], _LOG_ENTRY_SCHEMA).limit(0)
    )


def _open_log(warehouse: Warehouse, name: str) -> KeyedLog:
    return KeyedLog(warehouse, Layer.LOADING, name, "upload_id")


def _assign_generations(uploads: DataFrame) -> DataFrame:
    def link_file_versions(df: DataFrame) -> DataFrame:
        return link_versions(
            df, _FILE_KEYS, [UPDATED_AT, "upload_id"], carry=["upload_id"]
        )

    loaded = link_file_versions(uploads.filter(F.col("status") == codes.LOADED))
    return (
        link_file_versions(uploads)
        .select(
            "upload_id", *_FILE_KEYS, F.col("version").alias("generation"), "status"
        )
        .join(
            loaded.selectExpr("upload_id", "previous.upload_id AS corrects"),
            "upload_id",
            "left",
        )
    )


def _diff_corrections(corrections: DataFrame, value_log: KeyedLog) -> DataFrame:
    """Diff each correction against its predecessor. With at most two values per key, shuffling first cannot skew."""
    upload_ids = corrections.selectExpr(
        "upload_id AS correction", "explode(array(upload_id, corrects)) AS upload_id"
    )
    values = join_null_safe(
        value_log.read(upload_ids), prevent_large_broadcast(upload_ids), ["upload_id"]
    ).withColumn("block", year_block())
    partition_keys = ["correction", *fao.MERGE_RULE.keys[:-1], "block"]
    is_new = F.col("upload_id") == F.col("correction")
    by_key = (
        repartition_by_size(values, partition_keys, values.count(), COMPARED_PER_TASK)
        .groupBy(*partition_keys, "year")
        .agg(
            F.bool_or(is_new).alias("in_new"),
            F.bool_or(~is_new).alias("in_old"),
            F.count("value").alias("figures"),
            (F.max("value") - F.min("value")).alias("distance"),
        )
    )
    is_changed = (F.col("figures") == 1) | (
        F.nanvl("distance", F.lit(0.0)) > MIN_VALUE_CHANGE
    )
    return by_key.groupBy(F.col("correction").alias("upload_id")).agg(
        F.count_if(~F.col("in_old")).alias("added"),
        F.count_if(F.col("in_old") & F.col("in_new") & is_changed).alias("changed"),
        F.count_if(~F.col("in_new")).alias("left_behind"),
    )
