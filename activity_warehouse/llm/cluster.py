"""What operators with Python code need from the cluster: this package on every executor."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import table_path

_PACKAGE = Path(__file__).resolve().parent.parent
_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors once per application, installed there or not."""
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    folder = Path(tempfile.mkdtemp(prefix="activity-warehouse-package-"))
    shutil.copytree(_PACKAGE, folder / "code" / _PACKAGE.name, ignore=lambda _, names: [
        n for n in names if "." in n and not n.endswith(".py") or n == "__pycache__"])
    context.addPyFile(shutil.make_archive(str(folder / _PACKAGE.name), "zip", folder / "code"))
    _shipped.add(context.applicationId)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))
