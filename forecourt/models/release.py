"""Versioned model releases: models are trained together, published together and loaded from one version.

A version contains ``<model>/model.json`` (settings and feature layout), ``<model>/trees``,
the value model's ``interval_stats`` and ``residual_variance.json``, and the ``menu`` of car models that
can be priced. Scoring needs only these artifacts, not the training data.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession

from forecourt.models.datasets import Dataset
from forecourt.models.intervals import IntervalStats, Leverage, residual_variance
from forecourt.models.trees import (
    TreeModel,
    TreeSettings,
    fit_trees,
    get_preset_settings,
    load_settings,
)
from forecourt.operators.joins import as_lookup
from forecourt.runtime import run_in_parallel
from forecourt.sources import folders
from forecourt.sources.versions import (
    iter_committed_paths,
    get_latest_version_path,
    publishing,
)

_INTERVAL_STATS_SCHEMA = (
    "i int, j int, feature_i string, feature_j string, gram double, inverse double"
)


@dataclass(frozen=True)
class PricingModel:
    """The value model and the statistics needed for its prediction intervals."""

    model: TreeModel
    leverage: Leverage
    residual_variance: float | None


@dataclass(frozen=True)
class Release:
    """One published version of the models."""

    spark: SparkSession
    path: str

    @classmethod
    def latest(cls, spark: SparkSession, model_dir: str) -> Release:
        """Return the latest release, pinned to its version so that later releases do not affect it."""
        return cls(spark, get_latest_version_path(spark, model_dir))

    def model(self, name: str) -> TreeModel:
        """Load the ``omv``, ``value`` or ``sale`` model."""
        return TreeModel.load(self.spark, f"{self.path}/{name}")

    def pricer(self) -> PricingModel:
        """Load the value model and its interval statistics."""
        model = self.model("value")
        stats_df = self.spark.read.schema(_INTERVAL_STATS_SCHEMA).parquet(
            f"{self.path}/interval_stats"
        )
        return PricingModel(
            model, Leverage.from_table(stats_df, model.layout), self.residual_variance()
        )

    def residual_variance(self) -> float | None:
        """Load the variance of the value model's training residuals."""
        return folders.read_json(self.spark, f"{self.path}/residual_variance.json")

    def menu(self) -> DataFrame:
        """Load the lookup table of car models that could be priced at training time."""
        return as_lookup(
            self.spark.read.schema("model string").parquet(f"{self.path}/menu")
        )


def resolve_settings(
    spark: SparkSession, model_dir: str | None, name: str, preset: str | None = None
) -> TreeSettings:
    """Return a model's settings from ``preset`` if given, else its last published settings, else the defaults."""
    if preset is None and model_dir is not None:
        for version_path in iter_committed_paths(spark, model_dir):
            if folders.exists(spark, f"{version_path}/{name}"):
                return load_settings(spark, f"{version_path}/{name}")
    return get_preset_settings(preset, name)


def train_release(
    model_dir: str | None,
    settings: Mapping[str, TreeSettings],
    get_dataset: Callable[[str], Dataset],
    menu_df: DataFrame,
) -> tuple[Release, dict[str, TreeModel]]:
    """Fit each model in ``settings``, publish them as one version, and return the release and the fitted models."""
    spark = menu_df.sparkSession
    with publishing(spark, model_dir) as path:

        def train_and_save(name: str) -> TreeModel:
            data = get_dataset(name)
            model = fit_trees(data, settings[name])
            write_tasks = [partial(model.save, spark, f"{path}/{name}")]
            if name == "value":
                write_tasks += [
                    partial(_write_interval_stats, path, data),
                    partial(_write_variance, path, data, model),
                ]
            run_in_parallel(spark, call, write_tasks)
            return model

        write_menu = partial(menu_df.write.parquet, f"{path}/menu")
        _, *models = run_in_parallel(
            spark,
            call,
            [write_menu, *(partial(train_and_save, name) for name in settings)],
        )
    return Release(spark, path), dict(zip(settings, models))


def _write_interval_stats(path: str, data: Dataset) -> None:
    IntervalStats.fit(data).table(data.rows.sparkSession).write.parquet(
        f"{path}/interval_stats"
    )


def _write_variance(path: str, data: Dataset, model: TreeModel) -> None:
    variance = residual_variance(
        model.predict(data.rows), data.target, model.layout.width
    )
    folders.write_json(
        data.rows.sparkSession, f"{path}/residual_variance.json", variance
    )
