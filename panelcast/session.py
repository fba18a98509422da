"""Helpers for creating a SparkSession and running Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression slows plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Per-session class loaders slow down codegen and force recompilation for every stream.
    "spark.sql.artifact.isolation.enabled": "false",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session for the CLI and tests. The library itself works with any session."""
    builder = SparkSession.builder.appName("panelcast")
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


def run_concurrently[Item, Result](
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 6,
) -> list[Result]:
    """Run independent Spark actions in a thread pool to improve executor utilization."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
