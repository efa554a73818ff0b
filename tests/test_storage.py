"""Test versioned tables, catalog publishing and the shared scratch folder."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from crosstally.session import run_concurrently
from crosstally.storage.files import Location
from crosstally.storage.logs import COMPACTION_BATCH_SIZE, KeyedLog
from crosstally.storage.scratch import materialize, get_shared_folder, short_lived_steps
from crosstally.storage.versioned import VersionedTable
from crosstally.storage.warehouse import Layer, Warehouse
from crosstally.workspace import Workspace
from tests.making import collect_sorted_rows


def create_range_df(spark, *bounds, value=0):
    return spark.range(*bounds).withColumn("value", F.lit(value))


def test_update_rewrites_only_affected_buckets(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "odd [name]"), "id", buckets=4)
    original_df = table.replace(create_range_df(spark, 40))
    folders_before = table.snapshot().folders
    table.replace_keys(
        create_range_df(spark, 7, 8, value=1), create_range_df(spark, 7, 8)
    )

    assert (
        sum(
            folder != folders_before[bucket]
            for bucket, folder in table.snapshot().folders.items()
        )
        == 1
    )
    assert collect_sorted_rows(table.read()) == [
        (row_id, int(row_id == 7)) for row_id in range(40)
    ]
    assert collect_sorted_rows(table.read_keys(create_range_df(spark, 7, 9))) == [
        (7, 1),
        (8, 0),
    ]
    assert collect_sorted_rows(original_df) == [(row_id, 0) for row_id in range(40)]
    assert table.superseded_folders() == []

    table.replace(create_range_df(spark, 1))
    assert len(table.superseded_folders()) == 2
    assert table.replace(create_range_df(spark, 0)).isEmpty()


def test_rows_outside_declared_keys_are_rejected(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id", buckets=4)
    table.replace(create_range_df(spark, 40))
    with pytest.raises(ValueError, match="not announced"):
        table.replace_keys(
            create_range_df(spark, 40, value=1), create_range_df(spark, 1)
        )
    assert collect_sorted_rows(table.read().agg(F.count("*"), F.sum("value"))) == [
        (40, 0)
    ]


def test_conflicting_write_fails_without_overwriting_concurrent_commit(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id")
    table.replace(create_range_df(spark, 1))

    def simulate_concurrent_write(existing_df):
        table.replace(create_range_df(spark, 2))
        return existing_df

    with pytest.raises(FileExistsError):
        table.rewrite(create_range_df(spark, 1), simulate_concurrent_write)
    assert table.read().count() == 2


def test_table_is_created_from_existing_files_without_modifying_them(spark, tmp_path):
    create_range_df(spark, 9).write.parquet(str(tmp_path / "given"))
    original_files = {
        path: path.read_bytes() for path in Path(tmp_path, "given").iterdir()
    }
    table = VersionedTable(spark, str(tmp_path / "table"), "id", buckets=2)
    table.create(create_range_df(spark, 0).schema, str(tmp_path / "given"))
    table.replace_keys(create_range_df(spark, 0), create_range_df(spark, 5))

    assert collect_sorted_rows(table.read(), "id") == [(5,), (6,), (7,), (8,)]
    assert table.snapshot().buckets == 2
    assert {
        path: path.read_bytes() for path in Path(tmp_path, "given").iterdir()
    } == original_files
    with pytest.raises(FileExistsError):
        table.create(create_range_df(spark, 0).schema)


def test_publish_does_not_overwrite_unowned_table(spark, warehouse):
    warehouse.publish_table(Layer.CORE, "ours", create_range_df(spark, 1))
    create_range_df(spark, 3).write.saveAsTable(
        warehouse.catalog_name(Layer.CORE, "theirs")
    )
    with pytest.raises(ValueError, match="choose another prefix"):
        warehouse.publish_table(Layer.CORE, "theirs", create_range_df(spark, 1))
    assert spark.table(warehouse.catalog_name(Layer.CORE, "theirs")).count() == 3


def test_log_writes_incrementally_and_returns_latest_entries_per_key(spark, warehouse):
    log = KeyedLog(warehouse, Layer.LOADING, "made_up", "id")
    written_counts = []
    for run in range(COMPACTION_BATCH_SIZE + 1):
        log.record(
            create_range_df(spark, 10 * run, 10 * run + 11, value=run),
            emptied=create_range_df(spark, run, run + 1),
        )
        written_counts.append(log.table.snapshot().read(spark, [run + 1]).count())
    log.publish()

    assert written_counts[1 : COMPACTION_BATCH_SIZE - 1] + written_counts[
        COMPACTION_BATCH_SIZE:
    ] == [12] * (COMPACTION_BATCH_SIZE - 1)
    assert len(log.table.snapshot().folders) == 2
    expected = [
        (n, min(n // 10, COMPACTION_BATCH_SIZE))
        for n in (0, *range(COMPACTION_BATCH_SIZE + 1, 10 * COMPACTION_BATCH_SIZE + 11))
    ]
    assert (
        collect_sorted_rows(log.read())
        == collect_sorted_rows(
            spark.table(warehouse.catalog_name(Layer.LOADING, "made_up"))
        )
        == expected
    )
    assert collect_sorted_rows(log.read(create_range_df(spark, 8, 11))) == [
        (9, 0),
        (10, 1),
    ]


@pytest.mark.parametrize("bucketed", [False, True])
def test_table_remains_readable_during_republish(spark, warehouse, bucketed):
    def publish(value):
        if not bucketed:
            return warehouse.publish_table(
                Layer.LIVE, "busy", create_range_df(spark, 9, value=value)
            )
        table = warehouse.table(Layer.LIVE, "busy", bucket_by="id")
        table.replace(create_range_df(spark, 9, value=value))
        return warehouse.register(Layer.LIVE, "busy", table.snapshot())

    publish(0)
    table_name = warehouse.catalog_name(Layer.LIVE, "busy")
    with ThreadPoolExecutor(1) as pool:
        publish_future = pool.submit(lambda: [publish(value) for value in (1, 2, 3)])
        while not publish_future.done():
            assert spark.table(table_name).columns == ["id", "value"]
    publish_future.result()
    assert collect_sorted_rows(spark.table(table_name)) == [
        (row_id, 3) for row_id in range(9)
    ]


def test_temporary_warehouse_is_deleted_on_exit(spark):
    root = Location(spark, Warehouse.one_off(spark).root)
    assert root._files.cancelDeleteOnExit(root._path) and root._files.deleteOnExit(
        root._path
    )


def test_missing_input_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="cw_sector_dim"):
        Workspace(spark, tmp_path)["cw_items"]


def test_intermediate_results_are_written_to_shared_folder(spark):
    assert all(
        get_shared_folder(spark).removeprefix("file:") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_context_manager_cleans_up_only_its_own_intermediate_results(spark):
    def write_scratch_file():
        return materialize(spark.range(1)).inputFiles()[0]

    existing_file = write_scratch_file()
    with short_lived_steps():
        scoped_files = [
            write_scratch_file(),
            *run_concurrently(spark, write_scratch_file),
        ]
    assert [
        Location(spark, file).exists() for file in (existing_file, *scoped_files)
    ] == [True, False, False]


def test_local_session_creates_checkpoint_dir_when_unset():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    assert Path(
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    ).is_dir()


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        get_shared_folder(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared/"}
            )
        )
        == "/shared"
    )
