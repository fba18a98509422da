"""Storage formats for reading and writing job output tables."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    concat,
    length,
    lit,
    lower,
    nanvl,
    octet_length,
    raise_error,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructType

from panelcast.sources import storage
from panelcast.spec import Panel

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


class TableFormat(Protocol):
    """Interface for overwriting a table and reading the same rows back."""

    def write(self, df: DataFrame, path: str) -> None:
        """Overwrite the table at ``path``."""

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read the table using the schema it was written with."""


def _overwrite_writer(
    df: DataFrame, partition_columns: tuple[str, ...]
) -> DataFrameWriter:
    # Force static mode: dynamic overwrite would keep old partitions absent from the new data.
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.partitionBy(*partition_columns)


@dataclass(frozen=True)
class Parquet:
    """Parquet format for tables consumed by downstream jobs.

    Spark decodes batches of thousands of rows regardless of row size, but a batch never spans row
    groups. ``rows_per_group`` therefore limits the memory usage of each read task.
    """

    rows_per_group: int | None = None

    def write(self, df: DataFrame, path: str, *partition_columns: str) -> None:
        writer = _overwrite_writer(df, partition_columns)
        if self.rows_per_group:
            writer = writer.option("parquet.block.row.count.limit", self.rows_per_group)
        writer.parquet(path)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        return spark.read.schema(schema).parquet(path)


class Csv:
    """Human-readable CSV with a header, ISO dates, full precision and empty fields for nulls."""

    def write(self, df: DataFrame, path: str, *partition_columns: str) -> None:
        float_columns = [
            name for name, dtype in df.dtypes if dtype in ("double", "float")
        ]
        cleaned_df = df.withColumns(
            {name: nanvl(name, lit(None)) for name in float_columns}
        )
        _overwrite_writer(cleaned_df, partition_columns).options(**_CSV_OPTIONS).csv(
            path
        )

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        # Only string columns can contain newlines. Otherwise skip multiLine to keep files splittable.
        has_strings = any(isinstance(field.dataType, StringType) for field in schema)
        return spark.read.options(**_CSV_OPTIONS, multiLine=has_strings).csv(
            path, schema=schema
        )


@dataclass(frozen=True)
class LabelPartitionedFormat:
    """Format partitioned by lowercased ``series_label``, read back as ``folder_name``.

    Each task writes its own file per partition, so a label shared by all areas is still written in
    parallel. Under an ASCII locale, the JVM cannot create non-ASCII paths on a mounted file system,
    so a non-ASCII label fails the write with a descriptive error.
    """

    files: Parquet | Csv

    def write(self, df: DataFrame, path: str) -> None:
        label = lower("series_label")
        if not storage.takes_any_name(df.sparkSession, path):
            is_ascii = length(label) == octet_length(label)
            error_message = concat(
                lit("Start Spark under a UTF-8 locale to write the folder "), label
            )
            label = when(is_ascii, label).otherwise(raise_error(error_message))
        self.files.write(df.withColumn("folder_name", label), path, "folder_name")

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        df = self.files.read(
            spark, path, StructType(list(schema)).add("folder_name", "string")
        )
        # Neither CSV nor partition paths distinguish an empty label from null.
        return df.fillna("", ["series_label", "folder_name"])


PARQUET = Parquet()
# Use small row groups when each row holds an entire series or model.
PACKED_PARQUET = Parquet(rows_per_group=128)
CSV = Csv()


def sort_by_time(df: DataFrame, panel: Panel) -> DataFrame:
    """Sort rows for writing by series key and time, with null times last.

    Raw data can be heavily skewed. Range partitioning with a hash tie-breaker spreads a large
    series across consecutive files instead of sending it to a single task.
    """
    return df.orderBy(*panel.keys, asc_nulls_last(panel.time), xxhash64(*df.columns))
