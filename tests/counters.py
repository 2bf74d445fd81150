"""Measure I/O using Hadoop FileSystem statistics."""

from collections.abc import Callable


def measure_bytes_read(spark, action: Callable[[], object]) -> int:
    """Return the number of bytes a local session reads from files while ``action`` runs."""

    def get_total_bytes_read() -> int:
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    bytes_before = get_total_bytes_read()
    action()
    return get_total_bytes_read() - bytes_before
