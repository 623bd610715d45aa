"""Build DataFrame transforms from cached column expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache, reduce, wraps
from typing import Concatenate, ParamSpec

from pyspark.sql import Column, DataFrame

ColumnSteps = Iterator[dict[str, Column]]

_Options = ParamSpec("_Options")


def column_step(
    build: Callable[_Options, ColumnSteps],
) -> Callable[Concatenate[DataFrame, _Options], DataFrame]:
    """Turn a generator of column mappings into a transform ``step(rows, *args, **kwargs)``.

    Mappings are applied in order with ``withColumns``, so each can reference columns from earlier ones.

    Every Column operation is a JVM call, and a step can make thousands. Expressions are therefore built
    once per process for each set of arguments and reused across DataFrames and streaming micro-batches.
    """

    @cache
    def get_projections(
        *args: _Options.args, **kwargs: _Options.kwargs
    ) -> list[dict[str, Column]]:
        return list(build(*args, **kwargs))

    @wraps(build)
    def step(
        rows: DataFrame, *args: _Options.args, **kwargs: _Options.kwargs
    ) -> DataFrame:
        return reduce(
            lambda df, columns: df.withColumns(columns),
            get_projections(*args, **kwargs),
            rows,
        )

    return step
