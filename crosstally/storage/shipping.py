"""Make this library importable on executors where it is not installed."""

import io
from pathlib import Path
from weakref import WeakSet
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

from crosstally.storage.files import Location
from crosstally.storage.scratch import create_scratch_folder

_PACKAGE = Path(__file__).resolve().parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship the package to the executors once per SparkContext. No-op if it was loaded from a ``--py-files`` archive."""
    sc = spark.sparkContext
    if sc in _shipped_contexts or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for module in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    target = Location(
        spark, f"{create_scratch_folder(spark).path}/crosstally-modules.zip"
    )
    target.create(buffer.getvalue())
    sc.addPyFile(target.qualified())
    _shipped_contexts.add(sc)
