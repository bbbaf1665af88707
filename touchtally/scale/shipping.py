"""Make this package importable on the Python workers, whether or not it is installed there."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from touchtally.storage.files import ManagedFolder, write_bytes
from touchtally.storage.workspace import make_unique_path

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip the package sources and distribute them to the executors via shared storage, once per application."""
    if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
    folder = ManagedFolder(spark, make_unique_path(spark, "code"))
    folder.remove_at_exit()
    zip_path = f"{folder.path}/{folder.path.rpartition('/')[2]}.zip"
    write_bytes(spark, zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _shipped_contexts.add(spark.sparkContext)
