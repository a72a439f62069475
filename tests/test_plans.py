"""Tests for the physical plan properties that determine whether queries scale to large inputs."""

import re

import pytest

from crowdgauge.jobs.collector import INPUTS
from crowdgauge.jobs.history import open_raw_table, refresh_weeks
from crowdgauge.jobs.pages import PageRequest, serve_page
from crowdgauge.operators.filters import filter_time_range, find_places_by_name
from crowdgauge.plans import extract, live, statistics
from crowdgauge.queries import cleaning, pages, quality, trends, usage
from crowdgauge.queries.catalog import QUERIES
from crowdgauge.sources.tables import read_tables
from tests.rows import at, monday_readings

QUERY_MODULES = {topic.__name__ for topic in (cleaning, pages, quality, trends, usage)}

# The only queries that force a broadcast, mapped to the bound on its size.
BOUNDED_BROADCASTS = {
    "late_arrivals": "one row per shuffle partition",
    "lateness_limit_losses": "one row per shuffle partition",
}


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


@pytest.fixture
def plan(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name", [n for n, query in QUERIES.items() if query.__module__ in QUERY_MODULES]
)
def test_no_single_partition_cross_join_python_udf_or_unbounded_broadcast(
    large, empty_data, plan, name
):
    plan_text = plan(QUERIES[name](large, empty_data))
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoopJoin|BatchEvalPython", plan_text
    )
    assert ("BroadcastExchange" in plan_text) == (name in BOUNDED_BROADCASTS)


@pytest.mark.parametrize(
    "name",
    "clean_readings weekday_slot_matrix calendar_overview year_over_year level_shifts".split(),
)
def test_reports_on_cleaned_readings_shuffle_twice(large, small_data, plan, name):
    plan_text = plan(QUERIES[name](large, small_data))
    assert plan_text.count("Exchange") == 2
    assert "partial_max_by" in plan_text.split("Exchange")[-1]
    assert (
        "struct<seq:bigint,place_id:bigint,ts:timestamp_ntz,occupancy:int>" in plan_text
    )


@pytest.mark.parametrize(
    "name",
    "fill_gaps opening_hours_readings baseline_backtest place_correlation".split(),
)
def test_full_series_is_not_broadcast_even_on_small_input(
    spark, small_data, plan, name
):
    lines = plan(QUERIES[name](spark, small_data)).splitlines()
    depths = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    for start in (
        index for index, line in enumerate(lines) if "BroadcastExchange" in line
    ):
        end = next(
            n for n in range(start + 1, len(lines)) if depths[n] <= depths[start]
        )
        assert "occupancy" not in "".join(lines[start:end])


@pytest.mark.parametrize(
    "name",
    [
        "baseline_profiles",
        "monthly_means_labelled",
        "picked_months_weekday_means",
        "slice_readings",
        "temporal_crossfilter",
    ],
)
def test_time_range_filters_are_pushed_down(large, small_data, plan, name):
    plan_text = plan(QUERIES[name](large, small_data))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(ts,", plan_text)


def test_time_ranges_prune_weekly_partitions(large, out, plan):
    table = open_raw_table(large, out)
    table.append(monday_readings(large, range(4)))
    filtered_df = filter_time_range(
        table.read(), at("00:00", weeks=1), at("00:00", weeks=3)
    )
    assert re.search(
        r"PartitionFilters: [^\]]*>= 202102[^\]]*<= 202103", plan(filtered_df)
    )
    assert filtered_df.count() == 2


def test_live_page_scans_only_required_week_partitions(large, small_data, out, plan):
    refresh_weeks(large, small_data, out)
    page = serve_page(
        large, out, small_data, PageRequest("live", ["Gym"], as_of=at(weeks=10))
    )
    partition_filter = re.compile(
        r"PartitionFilters: [^\]]*>= 2021(07|11)[^\]]*<= 2021"
    )
    for name in ("current", "baseline", "comparison", "day_curve"):
        scans = [
            line for line in plan(page[name]).splitlines() if f"{out}/readings" in line
        ]
        assert scans and all(map(partition_filter.search, scans))


def test_place_filter_is_applied_before_first_shuffle(spark, small_data, plan):
    readings, places = read_tables(spark, small_data, "readings", "places")
    selected_places = find_places_by_name(places, ["Gym"])
    as_of = at(weeks=9)
    for page_df in (
        extract.slice_readings(readings, places, ["Gym"]),
        live.day_curve(readings, as_of, chosen=selected_places),
        live.compare_to_baseline(readings, places, as_of, chosen=selected_places),
        statistics.build_temporal_comparison(readings, chosen=selected_places).combined,
        statistics.build_annual_overview(readings, chosen=selected_places).combined,
        statistics.build_season_overview(readings, chosen=selected_places).combined,
        statistics.calendar_overview(readings, chosen=selected_places).combined,
        statistics.build_trends_overview(readings, as_of, chosen=selected_places),
    ):
        *above_scans, _ = re.split(r"FileScan parquet \[seq", plan(page_df))
        assert above_scans and all(
            "LeftSemi" in text.split("Exchange")[-1] for text in above_scans
        )


def test_json_bodies_are_parsed_once_before_shuffle(large, small_data, plan):
    *post_shuffle_stages, scan_stage = plan(
        QUERIES["decode_snapshots"](large, small_data)
    ).split("Exchange")
    assert "body" not in "".join(post_shuffle_stages)
    assert len(re.findall(r"from_json\([^#]*IdRecinto,IntegerType", scan_stage)) == 1
