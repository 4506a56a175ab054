"""Tests for query plan properties that affect scalability on a cluster."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from skyledger.functions.epoch import DAY
from skyledger.operators import codec, sequences
from skyledger.plans import inputs
from skyledger.plans.catalogue import get_named_queries
from skyledger.schemas import OBSERVATION_KEY
from skyledger.session import default_settings
from skyledger.sources.datasets import read_dataset
from skyledger.sources.merges import find_candidate_duplicate_keys
from skyledger.streaming.bounded_dedup import deduplicate_within
from skyledger.streaming.stages import merge_events
from tests.support import MIDNIGHT_EPOCH_SECONDS, event, create_df

# Queries that run as a single plan, without writing intermediate tables.
SINGLE_PLAN_QUERIES = """
    dashboard_kpis observations_over_time top_countries_by_aircraft top_countries_by_observations latest_positions
    table_counts recent_observations recent_positions leading_metrics traffic_rollup rolling_active_aircraft
    country_daily_ranking traffic_density_grid quality_verdict layer_consistency poll_health topic_offset_audit
    landing_schema_drift replayed_landing_files duplicate_keys raw_field_completeness arrival_delay_profile
    position_freshness callsign_conflicts flight_legs takeoffs_and_landings aircraft_daily_usage position_jumps
    coverage_gaps resample_tracks airspace_replay close_encounters holding_patterns route_flows
    approx_motion_quantiles approx_frequent_callsigns
""".split()


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", SINGLE_PLAN_QUERIES)
def test_plans_have_no_python_udf_cross_join_or_global_window(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(get_named_queries()[name](spark, sample_dir))
    assert not re.search("Python|Pandas|Arrow|CartesianProduct|NestedLoopJoin", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


def test_validation_filters_are_pushed_down_and_unused_columns_are_pruned(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        inputs.observations(spark, sample_dir, ["origin_country"]), "formatted"
    )
    pushed_filters, read_schema = (
        re.search(f"{section}: (.*)", plan)[1]
        for section in ("PushedFilters", "ReadSchema")
    )
    assert (
        "IsNotNull(icao24)" in pushed_filters
        and "LessThanOrEqual(latitude,90.0)" in pushed_filters
    )
    assert "origin_country" in read_schema and not re.search(
        "velocity|altitude|squawk|landed_at", read_schema
    )


def test_deduplication_drops_local_duplicates_before_single_shuffle(
    spark, sample_dir, plan_of
):
    _, before_shuffle = plan_of(inputs.observations(spark, sample_dir)).split(
        "Exchange"
    )
    assert re.search("WindowGroupLimit .* Partial", before_shuffle)


def test_second_batch_scans_only_existing_keys_in_its_time_range(spark, plan_of):
    table = inputs.create_warehouse(spark).observations
    merge_events(create_df(spark, [event(0), event(600), event(DAY)]), table)
    candidate_keys_df = find_candidate_duplicate_keys(
        table, create_df(spark, [event(590), event(650)]), OBSERVATION_KEY
    )
    pushed_filters = " ".join(
        re.findall("PushedFilters: (.*)", plan_of(candidate_keys_df, "formatted"))
    )
    assert (
        f"GreaterThanOrEqual(event_time,{MIDNIGHT_EPOCH_SECONDS + 590})"
        in pushed_filters
    )
    assert (
        f"LessThanOrEqual(event_time,{MIDNIGHT_EPOCH_SECONDS + 650})" in pushed_filters
        and len(candidate_keys_df.inputFiles()) == 1
    )


def test_bounded_deduplication_has_no_python_udf(spark, plan_of):
    assert not re.search(
        "Python|Pandas|Arrow",
        plan_of(deduplicate_within(inputs.create_warehouse(spark).raw.stream())),
    )


def test_filtering_decoded_messages_does_not_repeat_json_parsing(
    spark, sample_dir, plan_of
):
    events_df = codec.decode_messages(read_dataset(spark, sample_dir, "topic_messages"))
    assert (
        plan_of(events_df.where("latitude > 0 AND icao24 IS NOT NULL")).count(
            "from_json"
        )
        == 1
    )


def test_skewed_key_is_distributed_across_partitions(spark):
    skewed_df = spark.range(0, 6_000_000, 60, 2).select(
        lit("000001").alias("icao24"), col("id").alias("event_time")
    )
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        lagged_df = sequences.with_previous(skewed_df, within=900).withColumn(
            "task", spark_partition_id()
        )
        partition_counts = [
            count
            for _, count in lagged_df.groupBy("task").agg(F.count("previous")).collect()
        ]
    assert sum(partition_counts) == 99_999 and max(partition_counts) < 25_000
