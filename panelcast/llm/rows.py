"""Helpers for passing a caller's columns through an operator without name collisions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64


def pack_columns(docs: DataFrame) -> DataFrame:
    """Keep ``doc_id`` and ``text``, and pack other columns by position in a ``carried`` struct."""
    positional = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    id_col, text_col = (f"c{docs.columns.index(name)}" for name in ("doc_id", "text"))
    passthrough_cols = [
        name for name in positional.columns if name not in (id_col, text_col)
    ]
    return positional.select(
        col(id_col).cast("long").alias("doc_id"),
        col(text_col).cast("string").alias("text"),
        struct(*passthrough_cols).alias("carried"),
    )


def unpack_columns(
    packed: DataFrame, docs: DataFrame, results: Mapping[str, Column] | None = None
) -> DataFrame:
    """Restore the columns of ``docs`` from ``packed`` and append the ``results`` columns."""
    results = results or {}
    core_cols = {docs.columns.index(name): name for name in ("doc_id", "text")}
    retained_cols = {
        i: name for i, name in enumerate(docs.columns) if name.lower() not in results
    }
    source_cols = [core_cols.get(i, f"carried.c{i}") for i in retained_cols]
    # Rename last, so that a column reference cannot resolve to a lateral column alias.
    return packed.select(*source_cols, *results.values()).toDF(
        *retained_cols.values(), *results
    )


def extract_fields(struct_col: str, *names: str) -> dict[str, Column]:
    """Return fields of a struct column as a ``results`` mapping for :func:`unpack_columns`."""
    return {name: col(struct_col)[name] for name in names}


def row_key() -> Column:
    """Build a join key from the id and text hash, for rows whose ids may be null or duplicated.

    Keys sort by id, with null ids last.
    """
    key = struct(col("doc_id").isNull(), "doc_id", xxhash64("text"))
    # Make fields nullable, as when read from Parquet, so joins need no cast and keep partitioning.
    return key.cast("struct<lacks_id: boolean, doc_id: long, text_hash: long>")
