"""Derived input tables shared by multiple jobs."""

from __future__ import annotations

import threading
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.models import datasets, splits
from forecourt.models.datasets import Dataset
from forecourt.operators import cleaning, dealers, valuation
from forecourt.runtime import materialize
from forecourt.sources.tables import read_table

TASKS = {"omv": datasets.OMV, "value": datasets.VALUE, "sale": datasets.SALE}
_MODELLING_COLUMNS = [
    name
    for name in cleaning.CLEANED_COLUMNS
    if name
    in (
        "list_id",
        "model",
        "brand",
        "availability",
        "days_to_sell",
        "dereg_value",
        "is_low_mileage_car",
    )
    or name in datasets.SALE_NUMERICS
]


class JobInputs:
    """Loads one job's inputs from a data directory, caching reused results so they are computed only once."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark, self.data_dir = spark, data_dir
        self._datasets: dict[str, Dataset] = {}
        self._sales: DataFrame | None = None
        self._lock = threading.Lock()
        self._sales_lock = threading.Lock()

    def table(self, name: str) -> DataFrame:
        """Read a stored table by name."""
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def cars(self) -> DataFrame:
        """The stored ``cars`` table."""
        return self.table("cars")

    @cached_property
    def premiums(self) -> DataFrame:
        """The COE premiums, keyed by month and category."""
        return valuation.unpivot_premiums(self.table("coe_wide"))

    @cached_property
    def cleaned(self) -> DataFrame:
        """The cleaned cars, not yet materialized."""
        return cleaning.clean(self.cars, self.premiums)

    @cached_property
    def cars_with_stated_mileage(self) -> DataFrame:
        """The modelling columns of the cleaned cars, with missing mileage left null."""
        encoded = self.cleaned.withColumn(
            "has_renewed_coe", F.col("has_renewed_coe").cast("int")
        )
        return materialize(encoded.select(_MODELLING_COLUMNS))

    @cached_property
    def modelling_cars(self) -> DataFrame:
        """The modelling columns of the cleaned cars, with missing mileage imputed."""
        return cleaning.fill_mileage(self.cars_with_stated_mileage)

    def sales_of(self, cars: DataFrame) -> DataFrame:
        """Filter cleaned cars to those sold, and add the dealer company and quick-sale label."""
        return dealers.sales_by_company(
            cars, self.table("listings"), self.table("dealers")
        )

    def sales(self) -> DataFrame:
        """Return the cached result of :meth:`sales_of` for the modelling cars."""
        with self._sales_lock:
            if self._sales is None:
                self._sales = materialize(self.sales_of(self.rows_for("value")))
        return self._sales

    def rows_for(self, model_name: str) -> DataFrame:
        """Return candidate training rows for the ``omv``, ``value`` or ``sale`` model, including incomplete rows."""
        if model_name == "sale":
            return dealers.with_top_dealer(self.sales())
        with self._lock:
            return self.modelling_cars

    def dataset(self, model_name: str) -> Dataset:
        """Return a model's training rows and vocabularies. Safe to call concurrently with one thread per model."""
        if model_name not in self._datasets:
            self._datasets[model_name] = datasets.prepare_dataset(
                self.rows_for(model_name), TASKS[model_name]
            )
        return self._datasets[model_name]

    def split_sales(self, seed: int = splits.SEED) -> Dataset:
        """Return the sale model's dataset with stratified ``split`` and ``fold`` columns."""
        sales = self.dataset("sale")
        return sales.with_rows(
            materialize(splits.with_stratified_folds(sales.rows, seed))
        )
