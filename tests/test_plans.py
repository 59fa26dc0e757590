"""Test the physical plan properties that determine job scalability."""

import re
from datetime import date

from pyspark.sql import functions as F

from riskfusion.plans.daily import feeds, regions
from riskfusion.plans.explore.feeds import violent_events_by_day
from riskfusion.plans.explore.history import escalation_episodes
from riskfusion.plans.features.history import shock_features
from riskfusion.plans.ingest.media import media_pending_days
from riskfusion.presets import FOCUS_BOX
from riskfusion.session import (
    overridden,
    create_local_dataframe,
    repartition_for_parallelism,
)
from riskfusion.sources import stores
from riskfusion.sources.feeds import Feeds
from tests.helpers import assert_same_rows, get_physical_plan, rows, run_statement


def test_rollups_use_column_pruning_and_partial_aggregation(spark, tiny_dir):
    plan = get_physical_plan(feeds.media_daily(spark, tiny_dir))
    scanned_columns = re.search(r"FileScan parquet \[(.*?)\]", plan)[1].split(",")
    assert (
        len(scanned_columns) == 7
        and "partial_min_by" in plan
        and "SortAggregate" not in plan
    )


def test_filters_are_pushed_down(spark, tiny_dir):
    assert "PushedFilters: [In(event_type" in get_physical_plan(
        violent_events_by_day(spark, tiny_dir)
    )
    assert "GreaterThanOrEqual(date_added" in get_physical_plan(
        media_pending_days(spark, tiny_dir)
    )


def test_keys_are_partially_deduplicated_before_shuffle(spark, tiny_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(feeds.advisories_daily(spark, tiny_dir)),
    )


def test_json_payload_is_parsed_once(spark, tiny_dir):
    assert (
        get_physical_plan(feeds.vessels_daily(spark, tiny_dir)).count("from_json") == 1
    )


def test_all_window_features_share_one_shuffle_and_one_sort(spark, tiny_dir):
    plan = get_physical_plan(shock_features(spark, tiny_dir))
    assert (plan.count("Exchange"), plan.count("Sort ")) == (1, 1)


def test_input_with_enough_partitions_is_not_repartitioned(spark):
    assert "Exchange" not in get_physical_plan(
        repartition_for_parallelism(spark.range(0, 100, 1, 16))
    )


def test_store_appends_without_broadcast_and_prunes_partitions_by_date(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stores, "BROADCAST_KEYS", 0)
    events_df = create_local_dataframe(
        spark, [(month, date(2024, month, 9)) for month in (1, 2, 3)], "id int, at date"
    )
    store = stores.EventStore(spark, str(tmp_path), events_df.schema, "id", F.col("at"))
    store.seed(events_df.filter("id < 3"))
    store.append_new(events_df.union(events_df), ["at"])
    assert rows(store.read(), "id", "generation") == [(1, 0), (2, 0), (3, 1)]
    single_day_df = store.on_days([date(2024, 2, 9)])
    assert ["month=2024-02-01" in file for file in single_day_df.inputFiles()] == [True]
    assert re.search(r"PushedFilters: \[.*2024-02-09", get_physical_plan(single_day_df))


def test_store_pushes_down_batch_key_ranges(spark, tmp_path):
    events_df = spark.range(1000, 9000, 500).withColumn("at", F.lit(date(2024, 1, 9)))
    store = stores.EventStore(spark, str(tmp_path), events_df.schema, "id", F.col("at"))
    store.seed(events_df)
    in_range_df = store.near_keys(events_df.filter("id IN (1000, 8500)"))
    assert rows(in_range_df, "id") == [(1000,), (8500,)]
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(id" in get_physical_plan(
        in_range_df
    )


def test_date_and_bbox_pushdown_and_grid_broadcast_with_auto_broadcast_disabled(
    spark, tiny_dir
):
    with overridden(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        },
    ):
        plan = get_physical_plan(regions.region_day_features(spark, tiny_dir))
        focus_box_plan = get_physical_plan(
            Feeds(spark, tiny_dir).conflict_within(FOCUS_BOX)
        )
    pushed_filters = " ".join(re.findall(r"PushedFilters: \[.*?\]", plan))
    assert all(
        f"GreaterThanOrEqual({column}," in pushed_filters
        for column in ("event_date", "fecha", "latitude", "longitude")
    )
    assert (
        plan.count("Join") == plan.count("BroadcastHashJoin") == 5
        and "collect_list" not in plan
    )
    assert "GreaterThanOrEqual(latitude,25.0)" in focus_box_plan


def test_region_assignment_matches_reference_when_grid_is_too_large_to_broadcast(
    spark, tiny_dir, no_broadcasts
):
    assigned_df = regions.media_region_assignment(spark, tiny_dir)
    assert "Broadcast" not in get_physical_plan(assigned_df)
    assert_same_rows(assigned_df, run_statement("media_region_assignment", tiny_dir))


def test_episodes_need_one_shuffle(spark, tiny_dir):
    assert (
        get_physical_plan(escalation_episodes(spark, tiny_dir)).count("Exchange") == 1
    )
