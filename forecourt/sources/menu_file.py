"""Export the car model menu as a single JSON document for a web form to load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.runtime import create_local_dataframe

_FIRST, _LAST = -1, 2**63 - 1


def write_menu(menu_df: DataFrame, path: str) -> None:
    """Write a single file containing an array of ``{"text": brand, "children": [...]}``, ordered by ``first_id``.

    Each brand is written on its own line, so the file is streamed out and never held in memory.
    """
    entry = F.to_json(
        F.struct(F.col("brand").alias("text"), "children"),
        {"ignoreNullFields": "false"},
    )
    line = F.concat(F.when(F.col("first_id") > 0, ",").otherwise(""), entry)
    brackets_df = create_local_dataframe(
        menu_df.sparkSession,
        "first_id long, line string",
        [(_FIRST, _LAST), ("[", "]")],
    )
    lines_df = menu_df.select("first_id", line.alias("line")).unionByName(brackets_df)
    lines_df.repartition(1).sortWithinPartitions("first_id").select("line").write.text(
        path
    )
