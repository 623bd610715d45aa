"""Lloyd's k-means on integer points, in expressions that run in the JVM.

The centroids are a literal array. ``zip_with`` and ``aggregate`` give a point's squared distance to each,
``array_min`` of (distance, number) structs picks its cluster, and one generated aggregation with a sum per
dimension moves the centroids. An iteration therefore shuffles only a row per task and cluster, however
many points a cluster has. All arithmetic is on integers, so the result does not depend on partitioning.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.arrays import evaluate_once
from forecourt.llm.frames import large_literal, unpack_columns, workspace
from forecourt.llm.vectors import quantise_vectors
from forecourt.runtime import ensure_min_partitions


class Centroids(NamedTuple):
    """The ``points`` of clusters 0, 1, ..., among vectors of ``dimensions`` entries multiplied by ``scale``."""

    points: list[list[int]]
    dimensions: int
    scale: int

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        k: int,
        dimensions: int,
        iterations: int = 5,
        scale: int = 256,
        seed: int = 0,
    ) -> Centroids:
        """Cluster all vectors of a table with ``vec_id`` and ``embedding``.

        The centroids start as the ``k`` vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, or as all of
        them if there are fewer. Each iteration replaces a centroid by the mean of its points, rounded down,
        and leaves one without points where it is.

        A vector takes no part if it is null, has another length, or holds a null or non-finite entry. Repeated
        rows count each time. A null id is chosen last as a start, and rows with one id in the order of their
        points. Other columns are ignored, and an empty table gives no centroids.
        """
        with workspace(vectors.sparkSession) as tables:
            usable = quantise_vectors(
                ensure_min_partitions(vectors.select("vec_id", "embedding")),
                scale,
                dimensions,
            )
            points = tables.hold(usable.select("row.vec_id", "point"))
            lot = F.sha2(
                F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
            )
            starts = points.orderBy(lot.asc_nulls_last(), "point").limit(k).collect()
            centroids = cls([start["point"] for start in starts], dimensions, scale)
            for _ in range(iterations):
                before, centroids = centroids, centroids._moved(points)
                if centroids == before:
                    break
        return centroids

    def assign(self, vectors: DataFrame) -> DataFrame:
        """The rows whose vectors can take part, with their nearest ``cluster`` and the squared ``distance`` to it.

        A tie goes to the smaller number. The two columns replace input columns of the same names.
        """
        points = quantise_vectors(
            ensure_min_partitions(vectors), self.scale, self.dimensions
        )
        nearest = points.withColumn(
            "nearest", evaluate_once(self._nearest(F.col("point")))
        )
        return unpack_columns(
            nearest,
            cluster=F.col("nearest.cluster"),
            distance=F.col("nearest.distance"),
        )

    def digests(self) -> list[str]:
        """For each centroid, the SHA-256 of its entries in decimal, joined by commas."""
        return [
            hashlib.sha256(",".join(map(str, point)).encode()).hexdigest()
            for point in self.points
        ]

    def _nearest(self, point: Column) -> Column:
        def candidate(centroid: Column, number: Column) -> Column:
            gaps = F.zip_with(point, centroid, lambda entry, central: entry - central)
            distance = F.aggregate(
                gaps, F.lit(0).cast("long"), lambda total, gap: total + gap * gap
            )
            return F.struct(distance.alias("distance"), number.alias("cluster"))

        return F.array_min(
            F.transform(large_literal(self.points, "array<array<long>>"), candidate)
        )

    def _moved(self, points: DataFrame) -> Centroids:
        moved = list(self.points)
        for cluster, count, *sums in self.column_sums(points).collect():
            moved[cluster] = [total // count for total in sums]
        return self._replace(points=moved)

    def column_sums(self, points: DataFrame) -> DataFrame:
        """Per ``cluster`` of a table with a ``point``: its number of points, and then their sum in each dimension."""
        assigned = points.select(
            "point", self._nearest(F.col("point"))["cluster"].alias("cluster")
        )
        sums = (
            F.expr(f"sum(point[{dimension}])") for dimension in range(self.dimensions)
        )
        return assigned.groupBy("cluster").agg(F.count("*"), *sums)
