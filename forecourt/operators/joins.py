"""Join helpers that handle larger-than-memory tables and skewed join keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from forecourt.runtime import checkpoint, create_local_dataframe, checkpoint_with_metric

BROADCAST_CONF_KEY = "spark.forecourt.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
MAX_HOT_KEYS = 10_000

_FIELD_BYTES = 16
_VARIABLE_WIDTH_TYPES = (StringType, ArrayType, MapType, StructType)


def materialize_lookup(table: DataFrame) -> DataFrame:
    """Checkpoint the smaller side of a join, and broadcast it if its measured size is within the threshold.

    Broadcasting avoids shuffling the other side. Above the threshold both sides are shuffled, but the
    checkpoint makes this side a plain scan, so adaptive query execution (AQE) can split skewed partitions.
    AQE cannot do so when the join is adjacent to an aggregation on the join key.
    """
    return _with_join_hint(*checkpoint_with_metric(table, _total_bytes(table)))


def as_lookup(table: DataFrame) -> DataFrame:
    """Apply the join hint of :func:`materialize_lookup` to a table already backed by a checkpoint or file."""
    return _with_join_hint(table, _estimate_size_bytes(table))


def local_lookup(
    spark: SparkSession, schema: str, columns: Iterable[Sequence]
) -> DataFrame:
    """Build a lookup with :func:`~forecourt.runtime.create_local_dataframe`, sizing it without a Spark job.

    The join hint is chosen as in :func:`materialize_lookup`.
    """
    arrays = [pa.array(column) for column in columns]
    size_bytes = sum(array.nbytes + _FIELD_BYTES * len(array) for array in arrays)
    return _with_join_hint(create_local_dataframe(spark, schema, arrays), size_bytes)


def join_lookup(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on a skewed key, using a broadcast join if ``table`` is small enough and a salted join otherwise."""
    return _join_by_size(
        rows, *checkpoint_with_metric(table, _total_bytes(table)), key, how
    )


def join_materialized(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join as in :func:`join_lookup`, for a ``table`` already backed by a checkpoint or file."""
    return _join_by_size(rows, table, _estimate_size_bytes(table), key, how)


def _join_by_size(
    rows: DataFrame, table: DataFrame, size_bytes: int, key: str, how: str
) -> DataFrame:
    if _fits_broadcast(table, size_bytes):
        return rows.join(F.broadcast(table), key, how)
    return salted_join(rows, table, key, how)


def _with_join_hint(table: DataFrame, size_bytes: int) -> DataFrame:
    return (
        F.broadcast(table)
        if _fits_broadcast(table, size_bytes)
        else table.hint("merge")
    )


def _fits_broadcast(table: DataFrame, size_bytes: int) -> bool:
    return size_bytes <= int(
        table.sparkSession.conf.get(BROADCAST_CONF_KEY, str(DEFAULT_BROADCAST_BYTES))
    )


def _estimate_size_bytes(table: DataFrame) -> int:
    return table.select(_total_bytes(table)).collect()[0][0] or 0


def _total_bytes(table: DataFrame) -> Column:
    width_exprs = [
        f"coalesce(octet_length(string(`{field.name}`)), 0)"
        for field in table.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    ]
    return F.sum(
        F.expr(" + ".join([f"{_FIELD_BYTES * len(table.columns)}L", *width_exprs]))
    )


def find_hot_keys(rows: DataFrame, key: str, num_partitions: int) -> DataFrame:
    """Return the keys that each occur in more than ``1 / num_partitions`` of the rows.

    A frequent-items sketch finds up to ``num_partitions`` candidates, most of which may be false positives,
    and a second pass counts them exactly. The result has fewer than ``num_partitions`` keys.
    """
    keys = rows.select(key)
    candidates = (
        keys.freqItems([key], 1 / num_partitions)
        .toDF("keys")
        .select(F.explode("keys").alias("_candidate"))
    )
    matched = keys.join(
        F.broadcast(candidates), F.col(key) == F.col("_candidate"), "left"
    )
    counts, total = checkpoint_with_metric(
        matched.groupBy(F.col("_candidate").alias(key)).count(), F.sum("count")
    )
    return counts.where(
        F.isnotnull(key) & (F.col("count") * num_partitions > total)
    ).select(key)


def salted_join(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Perform a salted inner, left, semi or anti join of two large tables. Only ``rows`` may be skewed.

    Hot keys, those with more than one partition's share of ``rows``, are detected first, so the key column
    should be cheap to rescan. Their rows are salted by input partition ID, and the matching rows of ``table``
    are replicated for every salt. There are at most ``MAX_HOT_KEYS`` hot keys, so they are safe to broadcast.
    """
    num_partitions = min(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_HOT_KEYS
    )
    hot_keys = F.broadcast(
        find_hot_keys(rows, key, num_partitions).withColumn(
            "_salt", F.lit(num_partitions)
        )
    )
    num_salts = F.coalesce("_salt", F.lit(1))
    # Null keys never match, so their rows can take any salt.
    salt = F.spark_partition_id() % F.nvl2(key, num_salts, F.lit(num_partitions))
    salted_rows = rows.join(hot_keys, key, "left").withColumn("_salt", salt)
    replicated = table.join(hot_keys, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_rows.join(replicated, [key, "_salt"], how).drop("_salt")


def with_membership(rows: DataFrame, members: DataFrame, flag: str) -> DataFrame:
    """Add a boolean ``flag`` column marking rows whose key is in ``members``, a table of distinct keys."""
    joined = rows.join(members.withColumn(flag, F.lit(True)), members.columns, "left")
    return joined.withColumn(flag, F.isnotnull(flag))


def find_existing_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the distinct ``keys`` that exist in a much larger ``table``.

    ``keys`` should be a lookup (see :func:`materialize_lookup`). The semi join then only scans the
    large table, whereas an anti join would shuffle all of its keys.
    """
    return table.select(keys.columns).join(keys, keys.columns, "left_semi").distinct()


def exclude_existing_keys(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Return the ``rows`` whose key is not in a much larger ``table``."""
    checkpointed = checkpoint(rows)
    return checkpointed.join(
        find_existing_keys(table, as_lookup(checkpointed.select(key))), key, "left_anti"
    )


def exclude_existing_rows(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the distinct ``rows`` that are not in a much larger ``table``, using null-safe equality."""
    row_struct = F.struct(*table.columns).alias("row")
    return exclude_existing_keys(
        table.select(row_struct), rows.select(row_struct).distinct(), "row"
    ).select("row.*")


def first_per_key(
    rows: DataFrame, key: str, order: Sequence[str | Column]
) -> DataFrame:
    """Return the first row for each key in ascending ``order``.

    Uses an aggregate rather than a window, so each task shuffles at most one row per key.
    """
    value_columns = [name for name in rows.columns if name != key]
    first_row = F.min_by(F.struct(*value_columns), F.struct(*order))
    return rows.groupBy(key).agg(first_row.alias("first")).select(key, "first.*")
