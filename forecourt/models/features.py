"""Feature vectors: numeric columns followed by one-hot encoded categorical columns, with baseline levels dropped."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = "features"


@dataclass(frozen=True)
class Vocabulary:
    """The levels of a categorical column seen in training. The baseline level has no indicator."""

    column: str
    baseline: str | None
    levels: tuple[str, ...]

    @classmethod
    def of(
        cls, column: str, values: Iterable[str], baseline: str | None = None
    ) -> Vocabulary:
        """Build a vocabulary from the sorted distinct values. The baseline defaults to the first level."""
        levels = sorted(set(values))
        if baseline is None and levels:
            baseline = levels[0]
        non_baseline_levels = tuple(level for level in levels if level != baseline)
        return cls(
            column, baseline if baseline in levels else None, non_baseline_levels
        )

    @property
    def names(self) -> list[str]:
        """The indicator feature names, such as ``brand=Land Rover``."""
        return [f"{self.column}={level}" for level in self.levels]

    @property
    def code(self) -> str:
        """The name of the index column added by :meth:`encode`."""
        return f"{self.column}_code"

    @cached_property
    def _indexer(self) -> StringIndexerModel:
        labels = [
            *self.names,
            (
                "no baseline"
                if self.baseline is None
                else f"{self.column}={self.baseline}"
            ),
        ]
        return StringIndexerModel.from_labels(
            labels, "_level", self.code, handleInvalid="keep"
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add each row's level index. Non-baseline levels come first, then the baseline, then unseen levels."""
        labeled_df = df.drop(self.code).withColumn(
            "_level", F.concat(F.lit(f"{self.column}="), self.column)
        )
        return self._indexer.copy().transform(labeled_df).drop("_level")

    def is_known(self) -> Column:
        """Return whether an encoded row's level was seen in training."""
        return F.col(self.code) <= len(self.levels)

    def indicator_no(self) -> Column:
        """Return the index of an encoded row's active indicator, or null if there is none."""
        return F.when(F.col(self.code) < len(self.levels), F.col(self.code).cast("int"))

    def one_hot(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a sparse one-hot vector to an encoded DataFrame. Requires at least one non-baseline level."""
        metadata = {"ml_attr": {"type": "nominal", "num_vals": len(self.levels) + 1}}
        indexed_df = df.select(
            "*",
            F.least(self.code, F.lit(len(self.levels))).alias(
                "_slot", metadata=metadata
            ),
        )
        return (
            OneHotEncoder(inputCol="_slot", outputCol=output_col)
            .fit(indexed_df)
            .transform(indexed_df)
            .drop("_slot")
        )


@dataclass(frozen=True)
class FeatureLayout:
    """The mapping from feature vector indices to features. It is saved with the model that uses it."""

    numerics: tuple[str, ...]
    vocabularies: tuple[Vocabulary, ...]

    @classmethod
    def from_json(cls, payload: dict[str, Any]) -> FeatureLayout:
        """Deserialize a layout from ``dataclasses.asdict`` output that was round-tripped through JSON."""
        vocabularies = (
            Vocabulary(entry["column"], entry["baseline"], tuple(entry["levels"]))
            for entry in payload["vocabularies"]
        )
        return cls(tuple(payload["numerics"]), tuple(vocabularies))

    @property
    def names(self) -> list[str]:
        """The feature names, in vector order."""
        return [
            *self.numerics,
            *(name for vocabulary in self.vocabularies for name in vocabulary.names),
        ]

    @property
    def width(self) -> int:
        """The length of a feature vector."""
        return len(self.names)

    @property
    def columns(self) -> list[str]:
        """The input columns required to build a feature vector."""
        return [
            *self.numerics,
            *(vocabulary.column for vocabulary in self.vocabularies),
        ]

    @property
    def vocabulary(self) -> Vocabulary:
        """The vocabulary of a layout that has exactly one."""
        (vocabulary,) = self.vocabularies
        return vocabulary

    def encode(self, df: DataFrame) -> DataFrame:
        """Add a level index column for every categorical column."""
        for vocabulary in self.vocabularies:
            df = vocabulary.encode(df)
        return df

    def positions(self) -> list[Column]:
        """Return the vector index of each encoded categorical column's active indicator, or null for the baseline."""
        indices, offset = [], len(self.numerics)
        for vocabulary in self.vocabularies:
            indices.append(vocabulary.indicator_no() + offset)
            offset += len(vocabulary.levels)
        return indices

    def as_points(self, df: DataFrame, *extra_cols: Column | str) -> DataFrame:
        """Select ``extra_cols``, the numeric features as ``vector`` and the indicator index (or -1) as ``level``."""
        level = F.coalesce(self.vocabulary.indicator_no(), F.lit(-1))
        return self.encode(df).select(
            *extra_cols, F.array(*self.numerics).alias("vector"), level.alias("level")
        )

    def check(self, df: DataFrame) -> None:
        """Raise :class:`FeatureMismatchError` if any of the required ``columns`` is missing."""
        missing = [name for name in self.columns if name not in df.columns]
        if missing:
            raise FeatureMismatchError(
                f"The input lacks {len(missing)} of the model's features: {', '.join(missing)}."
            )

    def vectorize(self, df: DataFrame) -> DataFrame:
        """Encode the categorical columns and add the sparse ``features`` vector. Numeric nulls become NaN."""
        self.check(df)
        encoded_df, ohe_cols = self.encode(df), []
        for vocabulary in self.vocabularies:
            if vocabulary.levels:
                ohe_cols.append(f"_{vocabulary.column}_indicators")
                encoded_df = vocabulary.one_hot(encoded_df, ohe_cols[-1])
        assembler = VectorAssembler(
            inputCols=[*self.numerics, *ohe_cols],
            outputCol=FEATURES,
            handleInvalid="keep",
        )
        return assembler.transform(encoded_df).drop(*ohe_cols)


class FeatureMismatchError(ValueError):
    """Raised when features differ between a model and its input, or between a saved model's artifacts."""


@dataclass(frozen=True)
class FeatureScaler:
    """Means and population standard deviations, stored to standardize new data consistently."""

    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> FeatureScaler:
        """Compute the statistics in one pass. A constant column gets standard deviation 1, so it scales to 0."""
        agg_exprs = [
            f"array(min(double({name})), max(double({name})), avg({name}), stddev_pop({name}))"
            for name in columns
        ]
        means, stddevs = {}, {}
        for name, (min_value, max_value, mean, stddev) in zip(
            columns, df.selectExpr(*agg_exprs).collect()[0]
        ):
            means[name], stddevs[name] = (
                (min_value or 0.0, 1.0) if min_value == max_value else (mean, stddev)
            )
        return cls(means, stddevs)

    def apply(self, df: DataFrame, prefix: str = "") -> DataFrame:
        """Replace the columns with their z-scores, or add the z-scores as new columns if ``prefix`` is given."""
        return df.withColumns(
            {
                prefix + name: (F.col(name) - mean) / self.deviations[name]
                for name, mean in self.means.items()
            }
        )
