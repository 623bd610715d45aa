"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.runtime import new_scratch_path
from forecourt.working import WorkingTables, working_tables

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

MAX_BATCH_BYTES = 8 << 20
MAX_PLAN_STRING_LENGTH = 256 << 10

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PLAN_STRING_LENGTH_CONF = "spark.sql.maxPlanStringLength"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> Column:
    """Return a non-null document join key that distinguishes different texts with the same id."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def document_sort_key() -> Column:
    """Return a sort key that orders rows by ``document``: ids ascending, nulls last."""
    return F.struct(F.isnull("document.doc_id").alias("unnamed"), "document")


def filter_documents(
    docs: DataFrame, selected_keys: DataFrame, once: bool = False
) -> DataFrame:
    """Return the rows of ``docs`` whose :func:`document_key` is in the ``document`` column of ``selected_keys``.

    If ``once`` is true, deduplicate the result by that key.
    """
    matched = pack_columns(docs, document=document_key()).join(
        selected_keys.select("document"), "document", "left_semi"
    )
    return unpack_columns(matched.dropDuplicates(["document"]) if once else matched)


def pack_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unpack_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Undo :func:`pack_columns` and add ``columns``, replacing any input columns of the same names."""
    names = rows.schema["row"].dataType.names
    original = {
        name.lower() if name.lower() in columns else name: F.col("row").getField(name)
        for name in names
    }
    # Use a separate select: inside a lambda, a name would otherwise resolve to an input column's lateral alias.
    computed = rows.select(
        "row", *(column.alias(f"new_{name}") for name, column in columns.items())
    )
    added = {name: F.col(f"new_{name}") for name in columns}
    return computed.select(
        *(column.alias(name) for name, column in (original | added).items())
    )


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap Arrow batches sent to Python at ``MAX_BATCH_BYTES``, unless the session already sets a limit.

    Several copies of each batch are held off-heap, and with whole documents Spark's default allows 64 MB batches.
    The setting is read at execution time, so it is not restored afterwards.
    """
    _set_default_conf(df.sparkSession, _BATCH_BYTES_CONF, MAX_BATCH_BYTES)
    return df


def limit_plan_string_length(spark: SparkSession) -> None:
    """Truncate plan strings to ``MAX_PLAN_STRING_LENGTH`` characters, unless the session already sets a limit.

    A session retains the plan strings of its last 1,000 queries, and they include every literal in full.
    """
    _set_default_conf(spark, _PLAN_STRING_LENGTH_CONF, MAX_PLAN_STRING_LENGTH)


def _set_default_conf(spark: SparkSession, key: str, value: int) -> None:
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def large_literal(values: list, data_type: str) -> Column:
    """Build a large literal from a single JSON string, which the optimizer parses once."""
    return F.from_json(F.lit(json.dumps(values, separators=(",", ":"))), data_type)


def store(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as Parquet in shared storage, where they survive executor loss, and read them back."""
    spark = rows.sparkSession
    path = new_scratch_path(rows.sparkSession)
    with _shuffle_cleanup(spark):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[WorkingTables]:
    """Yield working tables for an operator's intermediate results and remove them on exit."""
    with _shuffle_cleanup(spark), working_tables(spark) as tables:
        yield tables


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager cleanup of shuffle files, which are never read again once a table is written."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
