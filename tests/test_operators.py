"""Tests for the general-purpose operators on skewed data."""

from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from forecourt.operators.components import connected_components
from forecourt.operators.joins import filter_by_ids, lookup_join
from forecourt.operators.numbering import with_row_number, with_compact_index
from forecourt.operators.ordering import exact_quantiles, with_running_aggregate
from forecourt.operators.skew import find_hot_keys
from forecourt.session import MAX_GROUP_ROWS
from tests.support.compare import assert_same_rows, values

NUM_ROWS = 3000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the keys are 0, a sixth are null, and the rest are unique."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id END AS key"
    return spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "id", key_expr, "id * 7919 % 101 AS amount"
    )


@pytest.fixture
def unmerged_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def count_matching_partitions(df, condition):
    return len(
        {
            partition_id
            for partition_id, is_match in df.select(
                spark_partition_id(), expr(condition)
            ).collect()
            if is_match
        }
    )


def test_hot_keys_include_null(skewed, as_if_huge):
    assert set(values(find_hot_keys(skewed, ["key"]).split(skewed)[1], "key")) == {
        (None,),
        (0,),
    }
    assert find_hot_keys(skewed, ["id"]) is None


def test_all_hot_keys_are_split_at_high_cardinality(spark, as_if_huge):
    df = spark.range(150_000).selectExpr("id % 30000 AS key")
    assert find_hot_keys(df, ["key"]).split(df)[0].isEmpty()


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_join_matches_plain_join(spark, skewed, as_if_huge, how):
    lookup_df = spark.range(0, NUM_ROWS, 2).selectExpr(
        "CAST(id AS int) AS key", "-id AS label"
    )
    assert_same_rows(
        lookup_join(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


def test_lookup_join_spreads_hot_key_across_partitions(
    spark, skewed, as_if_huge, unmerged_partitions
):
    joined_df = lookup_join(
        skewed,
        spark.range(NUM_ROWS).selectExpr("id AS key", "id + 1 AS label"),
        ["key"],
    )
    assert count_matching_partitions(joined_df, "label = 1") > 3


def test_rows_are_numbered_across_partitions(skewed, unmerged_partitions):
    numbered_df = with_row_number(skewed, [desc("amount"), "id"], "place")
    sorted_rows = sorted(
        values(skewed, "id", "amount"), key=lambda row: (-row[1], row[0])
    )
    assert values(numbered_df, "place", "id", "amount") == [
        (row_number, *row) for row_number, row in enumerate(sorted_rows, 1)
    ]
    assert count_matching_partitions(numbered_df, "true") > 3


@pytest.mark.parametrize("far", [10**6, 2**45, 2**63 - 1])
def test_compact_index_preserves_order_of_sparse_keys(spark, far, as_if_huge):
    keys = [-far - 1, 1, 2, 500, far]
    indexed_df, max_index = with_compact_index(
        spark.createDataFrame(zip(keys), "id bigint"), "id"
    )
    assert (values(indexed_df, "id", "slot"), max_index) == (
        list(zip(keys, [1, 2, 3, 501, 502])),
        502,
    )


def test_running_total_of_hot_key_is_exact_and_distributed(skewed, as_if_huge):
    totals_df = with_running_aggregate(
        skewed, ["key"], [desc("id")], F.sum, col("amount"), "before", total="whole"
    )
    for condition in ("key = 0", "key IS NULL", "key = 2"):
        _, amounts, preceding_sums, group_totals = zip(
            *values(totals_df.filter(condition), "id", "amount", "before", "whole")[
                ::-1
            ]
        )
        assert preceding_sums == (None, *accumulate(amounts[:-1]))
        assert set(group_totals) == {sum(amounts)}
    assert count_matching_partitions(totals_df, "key = 0 AND whole > 0") > 3


def test_exact_quantiles_use_nearest_rank_method(skewed, as_if_huge):
    percentiles = {"lowest": 1, "median": 50, "p95": 95, "highest": 100}
    quantiles_df = exact_quantiles(
        skewed.select("key", "amount"), ["key"], "amount", percentiles
    )
    amounts = [amount for (amount,) in values(skewed.filter("key = 0"), "amount")]
    expected = tuple(
        amounts[-(-percentile * len(amounts) // 100) - 1]
        for percentile in percentiles.values()
    )
    assert values(quantiles_df.filter("key = 0"), *percentiles) == [expected]


@pytest.mark.parametrize("one_task_limit", [150, 100_000])
def test_connected_components_of_long_chain_star_and_isolated_nodes(
    spark, as_if_huge, one_task_limit
):
    spark.conf.set(MAX_GROUP_ROWS, one_task_limit)
    nodes = Random(3).sample(range(-500, 1000), 1500)
    chain = nodes[:900]
    star = nodes[900:1400]
    isolated = nodes[1400:]
    edges = [
        *zip(chain, chain[1:]),
        *((node, star[0]) for node in star * 2),
        (isolated[0], isolated[0]),
    ]
    components_df = connected_components(
        spark.range(-500, 1000), "id", spark.createDataFrame(edges), "lowest", "size"
    )
    groups = [chain, star, *([node] for node in isolated)]
    assert values(components_df, "id", "lowest", "size") == sorted(
        (n, min(g), len(g)) for g in groups for n in g
    )


@pytest.mark.parametrize(
    "threshold", ["10MB", "1", "-1"], ids=["estimated", "measured", "shuffled"]
)
def test_filter_by_ids_matches_plain_join(spark, request, threshold):
    request.addfinalizer(
        lambda: spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    edge_cases_df = spark.sql(
        f"SELECT explode(array(NULL, {-(2**63)}L, {2**63 - 1}L, 63L, 64L)) AS id"
    )
    df = spark.range(-200, 200).union(edge_cases_df)
    ids_df = spark.range(-150, 300, 3).union(edge_cases_df)
    for how in ("semi", "anti"):
        assert_same_rows(filter_by_ids(df, ids_df, how), df.join(ids_df, "id", how))
