"""Distribute this package to the executors' Python workers."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import nightrate
from nightrate.storage.files import Folder
from nightrate.storage.scratch import create_scratch_folder

_SHIPPING_LOCK = threading.Lock()
_SHIPPED_TO: weakref.WeakSet = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on current and future executors, even if not installed there."""
    sc = spark.sparkContext
    package_dir = Path(nightrate.__file__).parent
    with _SHIPPING_LOCK:
        # If running from an archive, it was submitted with the job and Spark distributes it.
        if sc in _SHIPPED_TO or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source_path in sorted(package_dir.rglob("*.py")):
                archive.write(source_path, source_path.relative_to(package_dir.parent))
        scratch_dir = create_scratch_folder(spark).path
        Folder(spark, scratch_dir).create_file(
            "nightrate-sources.zip", buffer.getvalue()
        )
        sc.addPyFile(f"{scratch_dir}/nightrate-sources.zip")
        _SHIPPED_TO.add(sc)
