"""Read corpus tables, stored as ``<name>.parquet``, and materialize intermediate results."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources.storage import materialize
from panelcast.sources.tables import read_with_file_schema

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "toxic"),
    "benchmark": ("item_id", "text"),
    "embeddings": ("vec_id", "embedding"),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its full file schema and validate that the required columns exist."""
    df = read_with_file_schema(spark, data_dir, name)
    missing = [column for column in REQUIRED_COLUMNS[name] if column not in df.columns]
    if missing:
        raise ValueError(f"Table {name} lacks the columns {', '.join(missing)}")
    return df


def materialize_intermediate(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame that is much smaller than the corpus to the shared directory.

    Partitions are sized for text and would each write a tiny file, so write one file per core.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return materialize(df.repartition(n_cores), label)
