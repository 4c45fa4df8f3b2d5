"""Tests for the ordering and join operators that mitigate skew from large groups and hot keys."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import create_map, desc, lit, spark_partition_id

from tablewright.operators import joins
from tablewright.operators.joins import lookup_join
from tablewright.operators.ordering import (
    dedup_by_precedence,
    with_row_number,
    with_running_totals,
    top_n_per_group,
)
from tablewright.streaming.sinks import create_append_sink, read_parquet_stream
from tests.support import from_pandas, get_physical_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def skewed():
    rng, n = np.random.default_rng(2), 3000
    keys = rng.choice(
        np.array(["hot", None, *(f"k{i}" for i in range(50))]),
        n,
        p=[0.4, 0.1, *[0.01] * 50],
    )
    return pd.DataFrame(
        {"id": rng.permutation(n), "key": keys, "weight": rng.integers(0, 9, n)}
    )


def test_row_numbers_are_consecutive_across_partitions(spark, skewed, many_partitions):
    numbered_df = with_row_number(from_pandas(spark, skewed), ["weight", "id"], "place")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert dict(numbered_df.select("place", "id").collect()) == dict(
        enumerate(skewed.sort_values(["weight", "id"]).id)
    )
    assert with_row_number(numbered_df.limit(0), ["id"], "again").count() == 0


def test_running_totals_span_partitions_including_null_keys(
    spark, skewed, many_partitions
):
    result = with_running_totals(
        from_pandas(spark, skewed), ["key"], desc("id"), ["weight"]
    ).toPandas()
    result = result.sort_values("id", ascending=False)
    groups = result.groupby("key", dropna=False).weight
    assert len(result) == len(skewed)
    assert result.weight_upto.equals(groups.cumsum()) and result.weight_total.equals(
        groups.transform("sum")
    )


def test_dedup_keeps_highest_precedence_row_and_sums_per_key(spark, skewed):
    deduped_df = dedup_by_precedence(
        from_pandas(spark, skewed.fillna("none")), ["key"], ["id"], summed=["weight"]
    )
    expected = skewed.fillna("none").groupby("key").agg({"id": "max", "weight": "sum"})
    assert collect_sorted_rows(deduped_df.select("key", "id", "weight")) == list(
        expected.itertuples(name=None)
    )


def test_top_n_applies_limit_before_shuffle(spark, skewed):
    plan = get_physical_plan(
        top_n_per_group(from_pandas(spark, skewed), ["key"], ["id"], 3)
    )
    assert "Partial" in plan.split("WindowGroupLimit\n")[1]


def test_large_lookup_uses_salted_join_instead_of_broadcast(
    spark, skewed, monkeypatch, many_partitions
):
    df = from_pandas(spark, skewed)
    lookup_df = df.where("key != 'k7'").groupBy("key").agg(F.max("id").alias("last"))
    broadcast_df = lookup_join(df, lookup_df, ["key"])
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    salted_df = lookup_join(df, lookup_df, ["key"])

    assert "SortMergeJoin" in get_physical_plan(
        salted_df
    ) and "SortMergeJoin" not in get_physical_plan(broadcast_df)
    assert (
        collect_sorted_rows(salted_df)
        == collect_sorted_rows(broadcast_df)
        == collect_sorted_rows(df.join(lookup_df, "key", "left"))
    )
    assert salted_df.withColumn(
        "task", spark_partition_id()
    ).toPandas().task.value_counts().max() < 0.3 * len(skewed)


def test_salting_distributes_duplicate_rows_across_partitions(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    df = spark.range(4000).selectExpr("if(id < 3000, 0, id) AS key", "0.5 AS p1")
    joined_df = lookup_join(
        df, spark.range(3500).selectExpr("id AS key", "id + 1 AS found"), ["key"]
    )
    result = joined_df.withColumn("task", spark_partition_id()).toPandas()
    assert joined_df.columns == ["key", "p1", "found"] and (
        len(result),
        result.found.count(),
    ) == (4000, 3500)
    assert result.task.value_counts().max() < 1500


def test_streaming_join_with_large_lookup_salts_hot_key(
    spark, skewed, monkeypatch, tmp_path
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    df = from_pandas(spark, skewed).withColumn(
        "extras", create_map(lit("weight"), "weight")
    )
    df.write.parquet(f"{tmp_path}/inbox")
    lookup_df = df.where("key != 'k7'").groupBy("key").agg(F.max("id").alias("last"))
    joined_df = lookup_join(
        read_parquet_stream(spark, f"{tmp_path}/inbox", df.schema), lookup_df, ["key"]
    )
    job = create_append_sink(
        joined_df.withColumn("task", spark_partition_id()), f"{tmp_path}/out"
    )
    replace(
        job, settings={"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ).catch_up()

    assert joined_df.columns == ["key", "id", "weight", "extras", "last"]
    assert collect_sorted_rows(
        job.read().drop("task", "extras")
    ) == collect_sorted_rows(df.drop("extras").join(lookup_df, "key", "left"))
    assert (
        job.read().select("task").toPandas().task.value_counts().max()
        < (skewed.key == "hot").sum()
    )


def test_salted_join_plan_has_single_join(spark):
    df = spark.range(400).selectExpr(
        "id", "CASE WHEN id < 300 THEN 7 WHEN id < 390 THEN id END AS key"
    )
    joined_df = joins.salted_join(
        df, spark.range(350).selectExpr("id AS key", "-id AS value"), ["key"]
    )
    assert (
        joined_df._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
    )
    expected = [(n, -7 if n < 300 else -n if n < 350 else None) for n in range(400)]
    assert collect_sorted_rows(joined_df.select("id", "value")) == expected
