"""Task definitions and training dataset preparation for each model."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.models.features import FeatureLayout, Vocabulary
from forecourt.operators.catalog import BASELINE_BRAND, SPECIFICATIONS
from forecourt.sources.schemas import ADVERT_OPTIONS

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Task:
    """A target and its feature columns. ``baselines`` overrides a category's reference level, by default its first."""

    target: str
    numerics: tuple[str, ...]
    categories: tuple[str, ...]
    baselines: Mapping[str, str] = field(default_factory=dict)

    def is_complete(self) -> Column:
        """Return a predicate that is true when the target and all features are non-null."""
        return F.expr(
            " AND ".join(
                f"{name} IS NOT NULL"
                for name in (self.target, *self.numerics, *self.categories)
            )
        )


VALUE_NUMERICS = (
    *SPECIFICATIONS,
    "omv",
    "mileage",
    "veh_age_mths",
    "month_to_coe_expiry",
)
SALE_NUMERICS = ("price", "value", *VALUE_NUMERICS, "has_renewed_coe", *ADVERT_OPTIONS)

OMV = Task("omv", SPECIFICATIONS, ("brand",))
OMV_STUDY = Task(
    "omv",
    (*SPECIFICATIONS, "veh_age_mths"),
    ("model", "brand"),
    {"brand": BASELINE_BRAND},
)
VALUE = Task("value", VALUE_NUMERICS, ("model",))
SALE = Task("quick_sale", SALE_NUMERICS, ("model",))


@dataclass(frozen=True)
class Dataset:
    """Rows with no nulls in the target or features, along with their feature layout."""

    rows: DataFrame
    layout: FeatureLayout
    target: str
    dropped_rows: int = 0

    def description(self) -> dict[str, Any]:
        """Return the target, layout and dropped row count as a JSON-serialisable dict."""
        return {
            "target": self.target,
            "layout": asdict(self.layout),
            "dropped_rows": self.dropped_rows,
        }

    def with_rows(self, df: DataFrame) -> Dataset:
        """Return a copy with the given rows and the same feature layout."""
        return replace(self, rows=df)

    def where(self, condition: Column) -> Dataset:
        """Filter the rows, keeping the full dataset's feature layout."""
        return self.with_rows(self.rows.where(condition))

    def on_log_scale(self) -> Dataset:
        """Return a copy whose target is the natural log of the current target, which must be positive."""
        log_target = f"ln_{self.target}"
        return replace(
            self,
            rows=self.rows.withColumn(log_target, F.log(self.target)),
            target=log_target,
        )


def prepare_dataset(df: DataFrame, task: Task) -> Dataset:
    """Drop and count incomplete rows and fit the vocabularies, which are part of the model, in a single pass."""
    is_complete = task.is_complete()
    levels = F.when(is_complete, F.struct(*task.categories)).alias("levels")
    level_counts = df.groupBy(levels).agg(F.count("*").alias("n")).collect()
    observed_levels = [row.levels for row in level_counts if row.levels is not None]
    dropped_count = sum(row.n for row in level_counts if row.levels is None)
    logger.info(
        "Target %s: dropped %d incomplete rows of %d.",
        task.target,
        dropped_count,
        sum(row.n for row in level_counts),
    )
    vocabularies = tuple(
        Vocabulary.of(
            name, (row[name] for row in observed_levels), task.baselines.get(name)
        )
        for name in task.categories
    )
    return Dataset(
        df.where(is_complete),
        FeatureLayout(task.numerics, vocabularies),
        task.target,
        dropped_count,
    )
