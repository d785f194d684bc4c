"""Distribute this library to executors so that their Python workers can import it."""

from __future__ import annotations

import io
import zipfile
from functools import lru_cache
from pathlib import Path

from pyspark.sql import SparkSession

from wardlake.sources.scratch import ScratchFolder


@lru_cache(maxsize=1)
def ship_library(spark: SparkSession) -> None:
    """Zip the library's source files and distribute them to the executors, once per session.

    This is a no-op if the library is already loaded from an archive, as with ``--py-files``.
    """
    package_dir = Path(__file__).parent
    if not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for py_file in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                py_file.relative_to(package_dir.parent).as_posix(), py_file.read_bytes()
            )
    scratch_dir = ScratchFolder(spark)
    zip_path = scratch_dir / f"{scratch_dir.name}.zip"
    zip_path.write_bytes(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.absolute_uri())
