"""Entity resolution: group renamed dealers and their branches into firms."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.components import connected_components, with_component
from forecourt.operators.groups import GroupStats
from forecourt.operators.joins import join_materialized
from forecourt.sources.schemas import AVAILABLE, SOLD
from forecourt.working import WorkingTables


def count_dealer_names(dealers: DataFrame) -> DataFrame:
    """Count rows (``n_rows``) per ``dealer_id`` and non-empty company ``name``."""
    dealer_names = dealers.select("dealer_id", F.trim("company").alias("name")).where(
        F.col("name") != ""
    )
    return dealer_names.groupBy("dealer_id", "name").agg(F.count("*").alias("n_rows"))


def resolve_firms(
    dealer_ids: DataFrame, names: DataFrame, tables: WorkingTables
) -> DataFrame:
    """Map each distinct ``dealer_id`` to a ``firm_id``: the smallest dealer ID transitively linked by shared names.

    Name matching is ASCII case-insensitive. Each dealer is linked only to the smallest dealer ID for each
    of its names, so the number of edges is linear in the number of dealers sharing a name.
    """
    normalized = names.select(
        "dealer_id",
        F.translate("name", ascii_uppercase, ascii_lowercase).alias("spelling"),
    )
    name_stats = normalized.groupBy("spelling").agg(
        F.min("dealer_id").alias("first"), F.count("*").alias("members")
    )
    edges = GroupStats.hold(tables, name_stats.where("members > 1"), "spelling").attach(
        normalized, ["dealer_id"]
    )
    components = connected_components(edges.select("dealer_id", "first"), tables)
    return with_component(dealer_ids.distinct().toDF("node"), components).toDF(
        "dealer_id", "firm_id"
    )


def compute_firm_metrics(
    members: DataFrame, names: DataFrame, listings: DataFrame, cars: DataFrame
) -> DataFrame:
    """Compute the most frequent name and the dealer, advert, sold and available counts per firm.

    ``members`` must be materialized. Each advert is counted once per firm. It counts as sold if any of
    its rows is sold, and otherwise as available if any row is available.
    """
    dealer_counts = members.groupBy("firm_id").agg(F.count("*").alias("n_dealers"))
    name_counts = (
        join_materialized(names, members, "dealer_id")
        .groupBy("firm_id", "name")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    firm_names = name_counts.groupBy("firm_id").agg(
        F.min(F.struct(-F.col("n_rows"), "name"))["name"].alias("firm_name")
    )

    status = F.col("availability")
    sold_flags = (
        cars.where(status.isin(SOLD, AVAILABLE))
        .groupBy("list_id")
        .agg(F.bool_or(status == SOLD).alias("sold"))
    )
    adverts = (
        join_materialized(listings.select("dealer_id", "list_id"), members, "dealer_id")
        .drop("dealer_id")
        .distinct()
    )
    advert_counts = (
        adverts.join(sold_flags, "list_id", "left")
        .groupBy("firm_id")
        .agg(
            F.count("*").alias("n_adverts"),
            F.count_if("sold").alias("n_sold"),
            F.count_if(~F.col("sold")).alias("n_available"),
        )
    )
    return (
        firm_names.join(dealer_counts, "firm_id", "right")
        .join(advert_counts, "firm_id", "left")
        .fillna(0)
    )
