"""Tests for the command-line interface, using synthetic files."""

import json

import pytest

from crosstally import cli
from crosstally.catalog import JOBS
from crosstally.quality.column_tests import ColumnTestFailure
from crosstally.workspace import Workspace
from tests.making import (
    make_archive_rows,
    make_csv_text,
    make_export_row,
    collect_sorted_rows,
    make_series,
    write_tables,
)


@pytest.fixture
def run(spark, data_dir, warehouse, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    common_args = [
        "--data",
        data_dir,
        "--warehouse",
        warehouse.root,
        "--prefix",
        warehouse.prefix,
        "--buckets",
        1,
    ]
    return lambda *args: cli.main([str(arg) for arg in (*args, *common_args)])


def test_list_describes_every_job(capsys):
    assert cli.main(["list"]) == 0
    assert [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line.endswith(".")
    ] == list(JOBS)


def test_run_passes_arguments_and_writes_the_result(run, spark, data_dir, tmp_path):
    write_tables(data_dir, fao_rows=make_archive_rows(1, [make_export_row(1, 1.0, 2)]))
    assert (
        run(
            "run",
            "fao_extract_pairs",
            "--set",
            "pairs=[[1, 2]]",
            "--output",
            tmp_path / "out",
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out")), "side") == [
        ("extracted",)
    ]


def test_failed_column_test_returns_nonzero_exit_code(run, monkeypatch):
    def failing_job(*_):
        raise ColumnTestFailure([])

    monkeypatch.setitem(JOBS, "model_schema_tests", failing_job)
    assert run("run", "model_schema_tests") == 1


@pytest.mark.parametrize("text", ["not,an,export\n", ""])
def test_rejected_export_is_reported_with_nonzero_exit_code(
    run, tmp_path, capsys, text
):
    (tmp_path / "broken.csv").write_text(text)
    assert run("load-export", tmp_path, "broken.csv") == 1
    assert json.loads(capsys.readouterr().out)["status"] == "unreadable"


def test_loads_responses_and_exports_from_directories(
    run, spark, data_dir, tmp_path, warehouse
):
    files = {
        "pages": json.dumps({"data": [make_series(1, {2019: 1, 2020: 2})]}),
        "bucket": make_csv_text([make_export_row(1, 3)]),
    }
    for name, text in files.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "first").write_text(text)
    assert (
        run(
            "load-answer",
            tmp_path / "pages",
            "--start",
            2020,
            "--end",
            2020,
            "--regions",
            "AAA",
        )
        == 0
    )
    assert run("watch-exports", tmp_path / "bucket") == 0
    workspace = Workspace(spark, data_dir, warehouse)
    assert collect_sorted_rows(workspace["cw_data"], "value") + collect_sorted_rows(
        workspace["fao_data"], "value"
    ) == [(2.0,), (3.0,)]
