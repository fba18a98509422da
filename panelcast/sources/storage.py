"""File system utilities for the cluster's shared storage."""

import tempfile
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Filename prefix of the marker added to a folder once its write is complete.
FINISHED_MARKER = "_FINISHED"
_PARTITIONS_PER_FILE = 8


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with the scheme and host that Spark would use."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def takes_any_name(spark: SparkSession, path: str) -> bool:
    """Return whether non-ASCII filenames are supported at ``path``.

    The JVM cannot write them to a mounted (``file:``) file system under an ASCII locale.
    """
    is_local_fs = qualify_path(spark, path).startswith("file:")
    return (
        not is_local_fs or spark._jvm.System.getProperty("sun.jnu.encoding") == "UTF-8"
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder exists and contains a completion marker."""
    return any(name.startswith(FINISHED_MARKER) for name in list_names(spark, folder))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder."""
    fs, source_path = _get_fs_and_path(spark, source)
    if not fs.rename(source_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be accessible to all executors.

    In local mode, a temporary directory is created if none is configured.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="panelcast-"))
    return sc.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Set the checkpoint directory if unset, so iterative jobs can truncate their lineage."""
    checkpoint_dir = get_checkpoint_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)


def make_unique_folder(spark: SparkSession, purpose: str) -> str:
    """Create a uniquely named folder under the checkpoint directory."""
    folder = f"{get_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    make_folder(spark, folder)
    return folder


def make_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder with :func:`make_unique_folder` that is deleted on application exit."""
    folder = make_unique_folder(spark, purpose)
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    return folder


def coalesce_for_write(shuffled_df: DataFrame) -> DataFrame:
    """Coalesce shuffle partitions to write fewer files. Use when little work follows the shuffle.

    Without its native library, Hadoop forks subprocesses for every file on a mounted disk, and each
    fork briefly counts as the executor's full memory footprint. Short tasks fork continuously.
    """
    spark = shuffled_df.sparkSession
    n_files = (
        int(spark.conf.get("spark.sql.shuffle.partitions")) // _PARTITIONS_PER_FILE
    )
    return shuffled_df.coalesce(max(n_files, spark.sparkContext.defaultParallelism))


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so the result survives executor loss."""
    spark = df.sparkSession
    path = f"{make_temp_folder(spark, purpose)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
