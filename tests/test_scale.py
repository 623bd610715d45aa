"""Test the query plan properties required to scale on a cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from forecourt import runtime
from forecourt.operators import advert_pages, market
from forecourt.operators.joins import (
    BROADCAST_CONF_KEY,
    find_hot_keys,
    materialize_lookup,
    salted_join,
)
from forecourt.plans import store
from forecourt.plans.inputs import JobInputs
from forecourt.sources.tables import read_table
from tests.support import assert_same_rows, collect_rows


def _get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_broadcast_depends_on_byte_size_not_row_count(spark, set_conf):
    set_conf(BROADCAST_CONF_KEY, 100_000)
    df = spark.range(1_000)
    narrow_df, wide_df = (
        spark.range(10).withColumn("text", F.repeat(F.lit("x"), length))
        for length in (10, 100_000)
    )
    assert "BroadcastHashJoin" in _get_executed_plan(
        df.join(materialize_lookup(narrow_df), "id", "left")
    )
    assert "SortMergeJoin" in _get_executed_plan(
        df.join(materialize_lookup(wide_df), "id", "left")
    )


def test_skew_join_splits_hot_key_when_lookup_is_too_large_to_broadcast(
    spark, set_conf
):
    set_conf(BROADCAST_CONF_KEY, 0)
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    set_conf("spark.sql.shuffle.partitions", 40)
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha1(string(id)) AS payload"
    )
    joined_df = skewed_df.join(
        materialize_lookup(skewed_df.groupBy("key").count()), "key"
    ).agg(F.max("payload"), F.count("*"))
    assert joined_df.collect()[0][1] == 90_000
    assert "skew=true" in _get_executed_plan(joined_df)


def test_salted_join_spreads_hot_key_and_matches_unsalted_join(spark, set_conf):
    set_conf("spark.sql.adaptive.enabled", False)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.shuffle.partitions", 30)
    skewed_df = spark.range(9_000, numPartitions=30).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 999, 1)) AS key"
    )
    lookup_df = spark.range(1_000).selectExpr("id % 500 AS key", "id AS partner")
    joined_df = salted_join(skewed_df, lookup_df, "key", "left")
    assert_same_rows(joined_df, collect_rows(skewed_df.join(lookup_df, "key", "left")))
    partition_sizes = [
        row["count"]
        for row in collect_rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 8


def test_only_hot_keys_are_selected_for_salting(spark):
    unique_keys_df = spark.range(20_000).selectExpr("id AS key")
    assert collect_rows(find_hot_keys(unique_keys_df, "key", 200)) == []
    assert collect_rows(
        find_hot_keys(
            unique_keys_df.selectExpr("if(key % 3 = 0, -1, key) AS key"), "key", 200
        )
    ) == [{"key": -1}]
    struct_keys_df = unique_keys_df.selectExpr(
        "named_struct('model', string(if(key % 3 = 0, -1, key))) AS key"
    )
    assert collect_rows(find_hot_keys(struct_keys_df, "key", 200)) == [
        {"key": {"model": "-1"}}
    ]


def test_cleaning_prunes_columns_and_avoids_shuffling_cars(spark, sample_dir, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.maxMetadataStringLength", 10_000)
    plan = _get_executed_plan(JobInputs(spark, sample_dir).cleaned)
    assert "GreaterThan(manufactured,2000)" in plan
    assert not re.search(
        "Exchange (hash|range)|Python|NestedLoop|img_links|extra#", plan
    )


def test_cleaning_codegen_stays_under_jit_method_size_limit(
    spark, sample_dir, set_conf, capsys
):
    set_conf("spark.sql.adaptive.enabled", False)
    JobInputs(spark, sample_dir).cleaned.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8_000
    )


def test_pages_are_parsed_once_in_jvm_before_shuffle(spark, sample_dir, set_conf):
    set_conf(
        "spark.sql.files.maxPartitionBytes",
        100_000 // spark.sparkContext.defaultParallelism,
    )
    pages_df = read_table(spark, sample_dir, "raw_pages")
    plan = _get_executed_plan(
        advert_pages.extract_adverts(pages_df, pages_df.select("url").distinct())
    )
    assert "Python" not in plan and "EqualTo(kind,advert)" in plan
    assert plan.count("- Exchange") == 1 and plan.index("- Exchange") < plan.index(
        "partial_min_by"
    )
    assert plan.count("regexp_replace(html#") == 1


def test_car_search_pushes_down_all_filters(spark, sample_dir, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", 10_000)
    plan = _get_executed_plan(store.table_scan(spark, sample_dir))
    assert all(
        predicate in plan
        for predicate in (
            "EqualTo(brand,Land Rover)",
            "GreaterThanOrEqual(price,20000.0)",
        )
    )


def test_competitor_count_avoids_range_join(spark, sample_dir):
    bands_df = spark.range(10).selectExpr(
        "id AS request_id", "id AS price_lower", "id * 10000 AS price_upper"
    )
    assert not re.search(
        "NestedLoop|Cartesian|SinglePartition",
        _get_executed_plan(
            market.with_competition(bands_df, read_table(spark, sample_dir, "cars"))
        ),
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path, set_conf):
    set_conf("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    set_conf(runtime.CHECKPOINT_SETTING, tmp_path)
    assert all(
        str(tmp_path) in path
        for path in runtime.materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_never_falls_back_to_local_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_shared_dir(session)
