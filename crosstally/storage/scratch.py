"""Materialize intermediate results in the cluster's shared folder, so that they survive executor loss."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from crosstally.storage.files import TemporaryFolder, escape_glob

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_block")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="crosstally-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once by writing it to Parquet and reading it back. The files are deleted on application exit.

    Unlike a checkpoint, the Parquet copy supports column pruning and has a known size, so Spark
    broadcasts it in a later join if and only if it is small enough.
    """
    return _write_and_read_back(df, create_step_folder(df.sparkSession))


def materialize_and_clean_up(build_df: Callable[[], DataFrame]) -> DataFrame:
    """:func:`materialize` the result of ``build_df``, then immediately delete any intermediates it materialized."""
    outer_folders = _scoped_folders.get([])
    with short_lived_steps():
        df = build_df()
        outer_folders.append(folder := create_scratch_folder(df.sparkSession))
        return _write_and_read_back(df, folder)


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a temporary folder under the shared folder. It is deleted on application exit."""
    return TemporaryFolder(spark, f"{get_shared_folder(spark)}/crosstally")


def create_step_folder(spark: SparkSession) -> TemporaryFolder:
    """Like :func:`create_scratch_folder`, but an enclosing :func:`short_lived_steps` block deletes the folder."""
    folder = create_scratch_folder(spark)
    _scoped_folders.get([]).append(folder)
    return folder


def _write_and_read_back(df: DataFrame, folder: TemporaryFolder) -> DataFrame:
    df.write.parquet(f"{folder.path}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(
        escape_glob(f"{folder.path}/rows")
    )


@contextmanager
def short_lived_steps() -> Iterator[None]:
    """Delete everything :func:`materialize` writes inside the block as soon as the block exits.

    Intended for long-running applications such as streams. The materialized DataFrames must not be used afterwards.
    """
    folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()
