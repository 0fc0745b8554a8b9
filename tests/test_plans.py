"""Tests for the physical plan properties that determine whether a query scales on a large cluster."""

import re

import pytest

from tablewright.plans.cars.listings import cars_mixed_folder_scan
from tablewright.plans.census.people import (
    census_expand_and_enrich,
    census_gain_by_marital_status,
    read_people,
)
from tablewright.plans.flights.delays import (
    flights_airtime_trend,
    flights_delay_quantiles,
)
from tablewright.plans.flights.reports import (
    flights_derived_features,
    flights_top_delays,
)
from tablewright.plans.passengers.features import passengers_frequency_index
from tests.support import get_physical_plan, settings


@pytest.fixture(autouse=True)
def like_a_large_input(spark, many_slices):
    """Simulate a large input by forcing many input splits and disabling automatic broadcast joins."""
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2048",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


@pytest.mark.parametrize(
    "query",
    [
        flights_derived_features,
        passengers_frequency_index,
    ],
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(spark, tiny_data, query):
    assert not re.search(
        r"\bExchange|Python|NestedLoop|Cartesian",
        get_physical_plan(query(spark, tiny_data)),
    )


def test_scan_prunes_unused_columns(spark, tiny_data):
    assert "ReadSchema: struct<air_time:double,distance:double>" in get_physical_plan(
        flights_airtime_trend(spark, tiny_data)
    )


def test_top_delays_avoid_global_sort(spark, tiny_data):
    plan = get_physical_plan(flights_top_delays(spark, tiny_data))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_airport_quantiles_rank_within_range_partitions(spark, tiny_data):
    plan = get_physical_plan(flights_delay_quantiles(spark, tiny_data))
    ranking_windows = [
        line for line in plan.splitlines() if "Window [" in line and "value#" in line
    ]
    assert (
        ranking_windows
        and all("_slice#" in line for line in ranking_windows)
        and "percentile" not in plan
    )


def test_outer_join_does_not_shuffle_people_by_marital_status(spark, tiny_data):
    plan = get_physical_plan(census_expand_and_enrich(spark, tiny_data))
    assert "FullOuter" not in plan and "BroadcastHashJoin" in plan


@pytest.mark.parametrize(
    ("query", "parser"),
    [
        (census_gain_by_marital_status, "from_csv("),
        (cars_mixed_folder_scan, "from_json("),
        (cars_mixed_folder_scan, "from_xml("),
    ],
)
def test_text_is_parsed_once(spark, tiny_data, query, parser):
    assert get_physical_plan(query(spark, tiny_data)).count(parser) == 1


def test_read_people_respects_requested_partition_count(spark, tiny_data):
    assert (
        read_people(
            spark, f"{tiny_data}/census_lines.parquet", partitions=3
        ).rdd.getNumPartitions()
        == 3
    )
