"""Helpers for array expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside lambdas, so an expensive expression would
    otherwise be recomputed for every reference and every array element.
    """
    return F.get(F.transform(F.array(value), func), 0)


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator so that predicate pushdown cannot duplicate the expression."""
    return F.explode(F.array(value))


def deduplicate_by_label(cells: Column) -> Column:
    """Keep the first struct for each ``label`` in an array, preserving order."""

    def first_per_label(ranked: Column) -> Column:
        return F.filter(
            ranked,
            lambda entry, rank: ~entry["label"].eqNullSafe(
                F.get(ranked, rank - 1)["label"]
            ),
        )

    def deduplicate(entries: Column) -> Column:
        indexed = F.transform(
            entries,
            lambda entry, i: F.struct(entry["label"].alias("label"), i.alias("at")),
        )
        deduped = F.transform(
            F.sort_array(bind(F.sort_array(indexed), first_per_label)["at"]),
            lambda i: entries[i],
        )
        return F.when(
            F.size(F.array_distinct(entries["label"])) == F.size(entries), entries
        ).otherwise(deduped)

    return bind(cells, deduplicate)
