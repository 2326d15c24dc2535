"""Tests for the physical plan properties that queries need to scale to large inputs."""

import re

import pytest

from forecourt.analytics.history import build_price_history
from forecourt.analytics.sketches import find_heavy_hitters
from forecourt.operators.joins import lookup_join
from forecourt.operators.star import (
    cleanse,
    compute_dimension_changes,
    get_latest_snapshot,
    build_fact_snapshot,
    extract_dimension_members,
    with_dimension_attributes,
)
from forecourt.operators.validation import get_accepted_sightings
from forecourt.plans.runs import get_stored_runs
from forecourt.queries import intake, staging, warehouse
from forecourt.queries.common import RUN_TIME, read_dimensions, read_latest_snapshot
from forecourt.schemas import DIMENSIONS, FACT, LOCATION, RAW_LISTINGS, SELLER, STAGING
from forecourt.session import (
    MAX_MEASURED_BROADCAST,
    estimate_size_bytes,
    get_max_broadcast_bytes,
)
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import read_table

# The JVM does not JIT-compile methods larger than this, so they run interpreted.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [staging.parse_prices, staging.transform_listings, warehouse.cleanse_staging],
)
def test_cleansing_uses_no_shuffle_or_python_udf(spark, sample, plan_of, query):
    assert not re.search("Exchange|Python|Arrow", plan_of(query(spark, sample)))


def test_validation_parses_each_field_once_and_stays_within_jit_limit(
    spark, sample, plan_of
):
    priced_df = get_accepted_sightings(read_table(spark, sample, RAW_LISTINGS)).filter(
        "price_vnd > 0"
    )
    assert plan_of(priced_df, "formatted").count("regexp_extract(") == 2
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(priced_df, "codegen"))
    assert 0 < max(map(int, method_sizes)) <= MAX_COMPILED_METHOD_BYTES


def test_card_extraction_pushes_down_filter_and_avoids_shuffle(spark, sample, plan_of):
    plan = plan_of(intake.extract_cards(spark, sample), "formatted")
    assert "EqualTo(page_kind,list)" in plan and "Exchange" not in plan


def test_price_history_shuffles_once(spark, sample, plan_of):
    assert (
        plan_of(build_price_history(read_table(spark, sample, FACT))).count("Exchange")
        == 1
    )


def test_latest_snapshot_prunes_partitions_of_other_runs(spark, odd, store, plan_of):
    store.replace(FACT, read_table(spark, odd, FACT))
    assert re.search(
        r"PartitionFilters: .*run_id#\d+L = 8",
        plan_of(get_latest_snapshot(store.read(FACT)), "formatted"),
    )


def test_latest_snapshot_is_resolved_from_store_without_spark_job(spark, odd, store):
    store.replace(FACT, read_table(spark, odd, FACT))
    runs = get_stored_runs(store)
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    last_job_id = max(get_job_ids())
    latest_df = read_latest_snapshot(spark, store.root)
    assert max(get_job_ids()) == last_job_id
    assert dict(latest_df.groupBy("run_id").count().collect()) == {8: runs[8].rows}


def test_fact_load_broadcasts_only_keys_with_measured_size_within_limit(
    spark, sample, plan_of, request
):
    request.addfinalizer(lambda: spark.conf.unset(MAX_MEASURED_BROADCAST))
    cleansed_df = cleanse(read_table(spark, sample, STAGING)).selectExpr(
        "*", "id AS slot"
    )
    changes = compute_dimension_changes(
        read_dimensions(spark, sample), extract_dimension_members(cleansed_df), RUN_TIME
    )
    # Each key row takes 56 bytes: three 8-byte words plus 32 hex digits.
    assert all(
        56 * change.keys.count() == 56 * change.size == change.key_bytes
        for change in changes.values()
    )
    for headroom_bytes, expected_join_counts in {0: (4, 2), -1: (3, 3)}.items():
        spark.conf.set(
            MAX_MEASURED_BROADCAST, changes[LOCATION].key_bytes + headroom_bytes
        )
        plan = plan_of(build_fact_snapshot(cleansed_df, changes, 9, RUN_TIME, 0))
        assert (
            plan.count("BroadcastHashJoin"),
            plan.count("SortMergeJoin"),
        ) == expected_join_counts


def test_small_dimensions_are_broadcast(spark, sample, plan_of):
    plan = plan_of(
        with_dimension_attributes(
            read_table(spark, sample, FACT), read_dimensions(spark, sample)
        )
    )
    assert (
        plan.count("BroadcastHashJoin") == len(DIMENSIONS)
        and "hashpartitioning" not in plan
    )


def test_highly_compressed_large_table_is_not_broadcast(spark, plan_of):
    details_df = materialize(
        spark.range(400_000).selectExpr(
            "id", "struct(map('label', repeat('x', 1000))) AS detail"
        )
    )
    assert estimate_size_bytes(details_df) < get_max_broadcast_bytes(spark)
    joined_df = lookup_join(spark.range(3), details_df, ["id"])
    assert len(joined_df.collect()) == 3 and "Broadcast" not in plan_of(joined_df)


def test_heavy_hitter_sketches_use_two_stage_aggregation(spark, sample, plan_of):
    plan = plan_of(find_heavy_hitters(read_table(spark, sample, RAW_LISTINGS)))
    assert plan.count("Exchange") == 2 and "hashpartitioning(salt" in plan


def test_dimension_above_broadcast_threshold_uses_salted_join(
    spark, sample, plan_of, as_if_huge
):
    plan = plan_of(
        with_dimension_attributes(
            read_table(spark, sample, FACT), read_dimensions(spark, sample, [SELLER])
        )
    )
    assert re.search(r"SortMergeJoin \[seller_sk#\d+L, _salt", plan)
