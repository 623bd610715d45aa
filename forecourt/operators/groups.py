"""Skew-aware joins between rows and their per-group statistics."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.working import WorkingTables

MAX_HOT_GROUPS = 10_000
MAX_SALTS = 4096
ROWS_PER_SALT = 256


class GroupStats(NamedTuple):
    """Materialized per-group statistics.

    ``table`` has one row per ``key``, with the group's row count in ``members``. ``largest`` is an
    upper bound on that count.
    """

    table: DataFrame
    key: str
    largest: int

    @classmethod
    def hold(
        cls, tables: WorkingTables, group_stats: DataFrame, key: str
    ) -> GroupStats:
        """Materialize the statistics and record the largest group size, or 0 if there are no groups."""
        table, metrics = tables.measure(group_stats, largest=F.max("members"))
        return cls(table, key, metrics["largest"] or 0)

    def attach(self, rows: DataFrame, salt_columns: Sequence[str]) -> DataFrame:
        """Inner join ``rows`` to their group's statistics, salting only if a group is large enough to need it."""
        if self.largest <= ROWS_PER_SALT:
            return rows.join(self.table, self.key)
        return join_group_stats(rows, self.table, self.key, salt_columns)


def join_group_stats(
    rows: DataFrame, group_stats: DataFrame, key: str, salt_columns: Sequence[str]
) -> DataFrame:
    """Join rows to their group's statistics, salting large groups to spread them across tasks.

    ``group_stats`` must be materialized, with one row per ``key`` and the group's row count in ``members``.
    Rows of a large group are salted by ``salt_columns``, and its statistics are replicated for every salt. Only
    the key hashes of the ``MAX_HOT_GROUPS`` largest groups are broadcast; the rest are too small to cause skew.
    """
    required_salts = F.least(
        F.ceil(F.col("members") / ROWS_PER_SALT), F.lit(MAX_SALTS)
    ).cast("int")
    hot_groups = F.broadcast(
        group_stats.where(F.col("members") > ROWS_PER_SALT)
        .select(F.xxhash64(key).alias("_group"), "members")
        .orderBy(F.desc("members"), "_group")
        .limit(MAX_HOT_GROUPS)
        .groupBy("_group")
        .agg(F.max(required_salts).alias("_salts"))
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn("_group", F.xxhash64(key)).join(
            hot_groups, "_group", "left"
        )
        return joined.withColumn("_salt", salt).drop("_group", "_salts")

    num_salts = F.coalesce("_salts", F.lit(1))
    salted_rows = with_salt(rows, F.pmod(F.hash(*salt_columns), num_salts))
    replicated_stats = with_salt(
        group_stats, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_rows.join(replicated_stats, [key, "_salt"]).drop("_salt")
