"""Distribute the package to executors so that Python workers can import it."""

import io
import zipfile
from contextlib import closing
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import SparkSession

from kerbside.cluster.scratch import new_scratch_path
from kerbside.cluster.storage import join_path, resolve_hadoop_path

_shipped_contexts = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make Kerbside importable on the executors, whether or not it is installed there."""
    sc = spark.sparkContext
    if sc in _shipped_contexts:
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    # If the package is not a directory, it was already submitted with the application as an archive.
    if package_dir.is_dir():
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        scratch_dir = new_scratch_path(spark, "kerbside")
        path = join_path(scratch_dir, f"{scratch_dir.rpartition('/')[2]}.zip")
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        with closing(fs.create(hadoop_path)) as stream:
            stream.write(zip_buffer.getvalue())
        sc.addPyFile(fs.makeQualified(hadoop_path).toUri().toString())
    _shipped_contexts.add(sc)
