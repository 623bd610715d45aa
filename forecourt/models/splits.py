"""Deterministic train/test splits and cross-validation folds.

Assignments use a seeded hash of ``list_id``, so they do not depend on row order or partitioning, and an
advert's rows never appear in both the training and test sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import salted_join
from forecourt.operators.ordering import with_position, with_running_total

SEED = 123
TRAIN, TEST = "train", "test"
HOLDOUT_TEST_FRACTION = 0.25
STRATIFIED_TEST_FRACTION = 0.2
FOLDS = 5

_HASH_RANGE = 2**32


def _hash_list_id(seed: int, salt: str) -> Column:
    return F.xxhash64(F.lit(f"{salt}:{seed}"), "list_id")


def is_training() -> Column:
    """Return whether a row is in the training split."""
    return F.col("split") == TRAIN


def holdout_side(
    seed: int = SEED, test_fraction: float = HOLDOUT_TEST_FRACTION
) -> Column:
    """Assign each advert to train or test independently, so assignments stay stable as the table grows."""
    return F.when(
        F.pmod(_hash_list_id(seed, "side"), F.lit(_HASH_RANGE))
        < test_fraction * _HASH_RANGE,
        TEST,
    ).otherwise(TRAIN)


def hashed_fold(n_folds: int, seed: int = SEED) -> Column:
    """Assign each advert to a fold by hash, without a shuffle. Fold sizes are only approximately equal."""
    return F.pmod(_hash_list_id(seed, "fold"), F.lit(n_folds)).cast("int")


def with_holdout_folds(df: DataFrame, n_folds: int, seed: int = SEED) -> DataFrame:
    """Add the holdout ``split`` and assign training adverts to folds whose sizes differ by at most one advert."""
    split_df = df.withColumn("split", holdout_side(seed))
    train_ids_df = split_df.where(is_training()).select("list_id").distinct()
    ranked_df = with_position(
        train_ids_df, "place", [_hash_list_id(seed, "fold"), "list_id"]
    )
    fold = (F.col("place") % n_folds).cast("int")
    return salted_join(
        split_df, ranked_df.select("list_id", fold.alias("fold")), "list_id", "left"
    )


def stratified_sides(
    sales_df: DataFrame,
    seed: int = SEED,
    test_fraction: float = STRATIFIED_TEST_FRACTION,
    n_folds: int = FOLDS,
) -> DataFrame:
    """Return each advert's ``quick_sale`` label, ``n_rows``, ``split`` and, for training adverts, ``fold``.

    Each class is ordered by hash and then split, so its proportions are exact to within one advert.
    """
    adverts_df = sales_df.groupBy("list_id").agg(
        F.max("quick_sale").alias("quick_sale"), F.count("*").alias("n_rows")
    )
    rank = F.col("preceding")
    is_test = rank < F.rint(F.col("total") * test_fraction)
    return with_running_total(
        adverts_df,
        F.lit(1),
        [_hash_list_id(seed, "stratum"), "list_id"],
        ["quick_sale"],
    ).select(
        *adverts_df.columns,
        F.when(is_test, TEST).otherwise(TRAIN).alias("split"),
        F.when(~is_test, (rank % n_folds).cast("int")).alias("fold"),
    )


def with_stratified_folds(sales_df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add each row's ``split`` and ``fold`` from :func:`stratified_sides`."""
    return salted_join(
        sales_df,
        stratified_sides(sales_df, seed).select("list_id", "split", "fold"),
        "list_id",
    )
