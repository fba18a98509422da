"""A single job run, with its output paths and support for resuming after an interruption."""

import logging
import re
import uuid
from collections.abc import Callable
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from panelcast.session import run_concurrently
from panelcast.sources import storage
from panelcast.sources.formats import PARQUET, TableFormat

logger = logging.getLogger(__name__)


class Output(NamedTuple):
    """A DataFrame and the table format to write it in."""

    rows: DataFrame
    format: TableFormat = PARQUET

    def write(self, path: str) -> None:
        """Write the rows to ``path``, overwriting any existing table."""
        self.format.write(self.rows, path)


class Export(NamedTuple):
    """A custom writer for output that is not a single table, called with the target folder."""

    write: Callable[[str], None]


# Pass a callable if a table's plan is slow to build, so planning overlaps with the other writes.
JobOutput = DataFrame | Output | Export | Callable[[], DataFrame | Output]


class Run:
    """Writes a job's stages to ``folder``, one subfolder per table.

    Each completed table gets a success marker with the run ID. Rerunning with the same ID reuses
    completed tables, while a new ID overwrites them. Downstream stages read the materialized
    tables, so recomputation after an executor loss is limited to the current stage.
    """

    def __init__(
        self, spark: SparkSession, folder: str, run_id: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.run_id = run_id or uuid.uuid4().hex
        if not re.fullmatch(r"[\w.-]+", self.run_id, re.ASCII):
            raise ValueError(
                f"A run id may hold only letters, digits, '_', '.' and '-': {run_id}"
            )
        self.written: list[str] = []

    @classmethod
    def in_new_folder(cls, spark: SparkSession, job_name: str) -> Self:
        """Create a run in a unique subfolder of the cluster's shared folder."""
        return cls(spark, storage.make_unique_folder(spark, job_name))

    def path(self, table_name: str) -> str:
        """Return the output path of a table in this run."""
        return f"{self.folder}/{table_name}"

    def stage(self, **outputs: JobOutput) -> dict[str, DataFrame]:
        """Write pending outputs concurrently and read all tables back.

        Once a stage writes anything, all later stages are rewritten in full, since they may
        depend on its previous output.
        """
        pending = [
            name for name in outputs if self.written or not self._is_finished(name)
        ]
        tables = run_concurrently(
            self.spark,
            lambda name: self._provide(name, outputs[name], name in pending),
            outputs,
        )
        self.written.extend(pending)
        return {
            name: df for name, df in zip(outputs, tables, strict=True) if df is not None
        }

    def table(
        self, name: str, df: DataFrame, table_format: TableFormat = PARQUET
    ) -> DataFrame:
        """Run a single-table stage and return the materialized table."""
        return self.stage(**{name: Output(df, table_format)})[name]

    def _provide(
        self, name: str, job_output: JobOutput, is_pending: bool
    ) -> DataFrame | None:
        resolved = job_output() if callable(job_output) else job_output
        output = Output(resolved) if isinstance(resolved, DataFrame) else resolved
        path = self.path(name)
        if is_pending:
            output.write(path)
            storage.touch(self.spark, self._marker(name))
        logger.info(
            "Run %s %s %s", self.run_id, "wrote" if is_pending else "reuses", path
        )
        if isinstance(output, Export):
            return None
        return output.format.read(self.spark, path, output.rows.schema)

    def _is_finished(self, table_name: str) -> bool:
        return storage.exists(self.spark, self._marker(table_name))

    def _marker(self, table_name: str) -> str:
        return f"{self.path(table_name)}/{storage.FINISHED_MARKER}_{self.run_id}"
