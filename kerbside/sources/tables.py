"""Read Parquet input tables and manage job datasets under a storage root."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbside.cluster.scratch import new_scratch_path
from kerbside.cluster.storage import (
    SUCCESS_MARKER,
    finished_at,
    glob_paths,
    join_path,
    write_parquet,
)
from kerbside.schemas import (
    FARE_FIELDS,
    INT,
    LONG,
    RIDE_SCHEMA,
    TEXT,
    TRIP_FIELDS,
    to_struct_type,
)

TABLE_SCHEMAS = {
    "rides": RIDE_SCHEMA,
    "trip_data": to_struct_type(
        {**dict.fromkeys(TRIP_FIELDS, TEXT), "file_month": INT}
    ),
    "trip_fare": to_struct_type(
        {**dict.fromkeys(FARE_FIELDS, TEXT), "file_month": INT}
    ),
    "csv_lines": to_struct_type(
        {"file_name": TEXT, "line_no": LONG, "line_text": TEXT}
    ),
    "boroughs": to_struct_type({"feature_no": LONG, "feature": TEXT}),
    "districts": to_struct_type({"district_id": LONG, "feature": TEXT}),
    "geo_files": to_struct_type({"file_id": LONG, "file_name": TEXT, "content": TEXT}),
}

RIDES_DATASET = "rides_final"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` with its declared schema to avoid inferring it from the file footers."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        join_path(data_dir, f"{name}.parquet")
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as a model summary. Uses Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def get_batch_path(table_path: str, batch_id: int | str) -> str:
    return join_path(table_path, f"batch={batch_id}")


def list_committed_batches(spark: SparkSession, table_path: str) -> list[int]:
    markers = glob_paths(
        spark, join_path(get_batch_path(table_path, "*"), SUCCESS_MARKER)
    )
    return sorted(int(marker.split("/")[-2].partition("=")[2]) for marker in markers)


@dataclass(frozen=True)
class Store:
    """Datasets stored as ``<name>.df`` Parquet directories under a root, which can be any Hadoop URI."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Store":
        """Return the store at ``root``, or a new one in scratch space if no root is given."""
        return cls(spark, str(root) if root else new_scratch_path(spark, "store"))

    def path(self, name: str) -> str:
        return join_path(self.root, f"{name}.df")

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a dataset. If it is partitioned by batch, read only the committed batches."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        path = self.path(name)
        if not glob_paths(self.spark, get_batch_path(path, "*")):
            return reader.parquet(path)
        committed_paths = [
            get_batch_path(path, batch_id)
            for batch_id in list_committed_batches(self.spark, path)
        ]
        return reader.option("basePath", path).parquet(*committed_paths)

    def write(self, name: str, df: DataFrame, mode: str = "overwrite") -> DataFrame:
        """Write a dataset, overwriting by default, and return it read back from storage."""
        write_parquet(df, self.path(name), mode=mode)
        return self.read(name, df.schema)

    def finished_at(self, name: str) -> int | None:
        return finished_at(self.spark, self.path(name))

    def rides(self, name: str = RIDES_DATASET) -> DataFrame:
        return self.read(name, RIDE_SCHEMA).select(*RIDE_SCHEMA.names)
