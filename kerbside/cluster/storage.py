"""Paths, commit markers and Parquet writes on any Hadoop file system."""

from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

SUCCESS_MARKER = "_SUCCESS"

# Override cluster defaults so that overwrites replace the whole directory and commits write the success marker.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def join_path(root: str, *parts: str) -> str:
    return "/".join([str(root).rstrip("/"), *parts])


def _new_java_object(spark: SparkSession, class_name: str, *args):
    return getattr(spark._jvm, class_name)(*args)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = _new_java_object(spark, "org.apache.hadoop.fs.Path", path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.create(hadoop_path).close()


def write_line_atomically(spark: SparkSession, path: str, line: str) -> None:
    """Create a single-line file atomically by writing and renaming a temporary file."""
    fs, temp_path = resolve_hadoop_path(spark, f"{path}.draft")
    with closing(fs.create(temp_path)) as stream:
        stream.write(line.encode())
    if not fs.rename(temp_path, resolve_hadoop_path(spark, path)[1]):
        raise OSError(f"Could not create {path}")


def concat_files(
    spark: SparkSession,
    part_paths: Sequence[str],
    path: str,
    header: str,
    footer: str,
    skip_bytes: int = 0,
) -> None:
    """Overwrite ``path`` with the header, part files and footer, skipping the first non-empty part's ``skip_bytes``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as target:
        target.write(header.encode())
        for part_fs, part_path in (
            resolve_hadoop_path(spark, part_path) for part_path in part_paths
        ):
            if part_fs.getFileStatus(part_path).getLen():
                with closing(part_fs.open(part_path)) as source:
                    source.seek(skip_bytes)
                    source.transferTo(target)
                skip_bytes = 0
        target.write(footer.encode())


def finished_at(spark: SparkSession, folder: str) -> int | None:
    """Return the directory's commit time in epoch milliseconds, or None if it has no success marker."""
    fs, marker = resolve_hadoop_path(spark, join_path(folder, SUCCESS_MARKER))
    return fs.getFileStatus(marker).getModificationTime() if fs.exists(marker) else None


def has_uncommitted_write(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory holds an uncommitted Spark write, rather than just lacking a success marker."""
    if not exists(spark, folder) or finished_at(spark, folder) is not None:
        return False
    return exists(spark, join_path(folder, "_temporary")) or not list_data_files(
        spark, folder
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def list_data_files(spark: SparkSession, pattern: str) -> list[str]:
    """List the files that Spark reads for a glob pattern: matching files and files in matching directories."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    files = []
    for match in fs.globStatus(hadoop_path) or []:
        statuses = fs.listStatus(match.getPath()) if match.isDirectory() else [match]
        files += [status.getPath().toString() for status in statuses if status.isFile()]
    return sorted(
        file for file in files if not file.rpartition("/")[2].startswith(("_", "."))
    )


def get_folder_size(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def read_first_line(spark: SparkSession, file: str) -> str | None:
    """Return the first line of a UTF-8 file, or None if the file is empty."""
    fs, hadoop_path = resolve_hadoop_path(spark, file)
    with closing(fs.open(hadoop_path)) as stream:
        reader = _new_java_object(spark, "java.io.InputStreamReader", stream, "UTF-8")
        return _new_java_object(spark, "java.io.BufferedReader", reader).readLine()


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return Spark's size estimate for a DataFrame, which for a scan is the total file size."""
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def write_parquet(
    frame: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    codec: str | None = None,
) -> None:
    frame.write.options(**_WRITE_OPTIONS).parquet(
        path, mode=mode, partitionBy=list(partition_by), compression=codec
    )


def write_with_metrics(
    frame: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    codec: str | None = None,
    **metric_exprs: str,
) -> dict:
    """Overwrite a Parquet directory and return SQL aggregate metrics observed in the same pass."""
    observation = Observation()
    observed = frame.observe(
        observation, *(F.expr(f"{sql} AS {name}") for name, sql in metric_exprs.items())
    )
    write_parquet(observed, path, partition_by, codec=codec)
    return observation.get
