"""Quantise embeddings to integer vectors so that sums and distances are exact and order-independent."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.frames import pack_columns


def quantise_vectors(
    vectors_df: DataFrame, scale: int, dimensions: int | None = None
) -> DataFrame:
    """Return each packed ``row`` with its quantised ``point``, the element-wise ``floor(embedding * scale)``.

    Drops rows whose vector is null, has a null or non-finite element, or does not match ``dimensions``, if given.
    """
    is_valid = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    if dimensions is not None:
        is_valid &= F.array_size("embedding") == dimensions
    point = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return pack_columns(vectors_df.where(is_valid), point=point)
