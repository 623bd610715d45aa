"""Tests for connected components and the underlying working tables and group joins."""

import os
import random
from urllib.parse import urlparse

from pyspark.sql import functions as F

from forecourt.operators.components import connected_components
from forecourt.operators.groups import ROWS_PER_SALT, GroupStats
from forecourt.runtime import create_local_dataframe
from forecourt.working import working_tables
from tests.support import assert_same_rows, make_dataframe, collect_rows


def compute_components(edges_df):
    with working_tables(edges_df.sparkSession) as tables:
        return dict(connected_components(edges_df, tables).collect())


def test_components_of_long_path_graph(spark):
    path = random.Random(0).sample(range(40), 40)
    edges_df = create_local_dataframe(
        spark, "one long, other long", [[*path[1:], 51, 60], [*path[:-1], 50, 60]]
    )
    assert compute_components(edges_df) == {
        **dict.fromkeys(range(40), 0),
        50: 50,
        51: 50,
    }


def test_components_of_star_graph_with_string_node_ids(spark):
    edges = [(str(i), "hub") for i in range(1, 1_000)]
    components = compute_components(
        make_dataframe(
            spark, "one string, other string", [*edges, ("x", None), ("é", "z")]
        )
    )
    assert components == {
        **{node: "1" for node, _ in edges},
        "hub": "1",
        "é": "z",
        "z": "z",
    }


def test_empty_graph_has_no_components(spark):
    assert compute_components(make_dataframe(spark, "one long, other long", [])) == {}


def test_working_tables_are_deleted_on_release_or_context_exit(spark):
    with working_tables(spark) as tables:
        released_df, (retained_df, metrics) = tables.hold(
            spark.range(3)
        ), tables.measure(spark.range(5), top=F.max("id"))
        files = [urlparse(df.inputFiles()[0]).path for df in (released_df, retained_df)]
        tables.release(released_df)
        assert metrics == {"top": 4} and list(map(os.path.exists, files)) == [
            False,
            True,
        ]
    assert not os.path.exists(files[1])


def test_join_is_salted_only_for_large_groups(spark):
    for hot_key_count, expect_salted in (
        (ROWS_PER_SALT, False),
        (20 * ROWS_PER_SALT, True),
    ):
        df = spark.range(hot_key_count + 50).selectExpr(
            "id", f"if(id < {hot_key_count}, -1, id) AS key"
        )
        counts_df = df.groupBy("key").agg(F.count("*").alias("members"))
        with working_tables(spark) as tables:
            joined_df = GroupStats.hold(tables, counts_df, "key").attach(df, ["id"])
            assert (
                "_salt" in joined_df._jdf.queryExecution().analyzed().toString()
            ) == expect_salted
            assert_same_rows(joined_df, collect_rows(df.join(counts_df, "key")))
