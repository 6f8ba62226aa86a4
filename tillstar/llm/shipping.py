"""Set up executors for Python tasks: distribute the package and limit the Arrow batch size."""

import functools
import io
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import tillstar
from tillstar.llm.ragged import CHUNK_BYTES
from tillstar.scratch import create_scratch_folder
from tillstar.sources.files import write_bytes

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@functools.lru_cache(maxsize=1)
def _ship_library(spark: SparkSession) -> None:
    """Zip the package and send it to the executors, unless it already runs from an archive."""
    package_dir = Path(tillstar.__file__).parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    path = f"{create_scratch_folder(spark, 'code')}/tillstar-{uuid.uuid4().hex}.zip"
    write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def prepare_executors(spark: SparkSession) -> None:
    """Make the package importable on executors, and limit the Arrow batch size if it is unset.

    By default a batch of texts takes up to 64 MB, with several copies across the JVM and Python.
    """
    _ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, CHUNK_BYTES)
