"""Base classes for streaming jobs: checkpointing, sink tables and query startup."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from panelcast.sources.merge_table import (
    DEFAULT_BUCKETS,
    Combine,
    MergeTable,
    newest_version,
)

# For unbounded state: RocksDB keeps it on executor disks and checkpoints only the changelog.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_START_LOCK = Lock()


class StreamJob(ABC):
    """Base job that merges a stream into a table with ``n_buckets`` buckets under ``folder``.

    Spark may replay the last micro-batch after a restart. Merges are idempotent, which gives
    exactly-once semantics. There is no watermark because a revision can affect any past month.
    """

    settings: Mapping[str, str] = {}

    def __init__(
        self, spark: SparkSession, folder: str, n_buckets: int = DEFAULT_BUCKETS
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.n_buckets = n_buckets

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that triggers every ``interval``, or processes available data and stops."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self.deliver)
        )
        with _temporary_settings(self.spark, self.settings):
            return writer.start()

    def stored(
        self, name: str, schema: str, combine: Combine, bucket_key: str
    ) -> MergeTable:
        """Return the named table in the job's folder, bucketed by ``bucket_key``."""
        path = f"{self.folder}/{name}"
        return MergeTable(
            self.spark, path, schema, combine, [bucket_key], self.n_buckets
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which may be stateful."""
        return stream_df

    @abstractmethod
    def deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of the transformed stream into the sink table."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""


class UpsertJob(StreamJob):
    """Streaming job that upserts each micro-batch by ``keys``, replacing entire rows."""

    keys: tuple[str, ...]
    schema: str

    def __init__(
        self, spark: SparkSession, folder: str, n_buckets: int = DEFAULT_BUCKETS
    ) -> None:
        super().__init__(spark, folder, n_buckets)
        versioned_schema = f"{self.schema}, version bigint"
        self.table = self.stored(
            "table", versioned_schema, newest_version(self.keys), self.keys[0]
        )

    def deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(batch_df.withColumn("version", lit(batch_id).cast("bigint")))

    def read(self) -> DataFrame:
        return self.table.read().drop("version")


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    A streaming query copies the session config at startup, so they are only needed until then.
    """
    with _START_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
