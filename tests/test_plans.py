"""Tests for query plan properties that determine the cost of a job over a long history."""

import re

import pytest

from rackledger.functions.times import QUARTER_HOUR
from rackledger.plans.facilities.network import build_device_rows
from rackledger.plans.power_systems.energy import extract_energy_readings
from rackledger.plans.virtualization.counters import CounterSeries, perf_window_stats
from rackledger.plans.virtualization.health import (
    host_capacity_status,
    host_health_status,
)
from rackledger.plans.virtualization.metrics import host_metrics_wide, vm_metrics_wide
from rackledger.plans.virtualization.names import build_name_lookup
from rackledger.plans.virtualization.panels import dashboard_metric_series
from rackledger.plans.virtualization.polls import flatten_vm_polls, newest_poll
from rackledger.session import session_settings
from rackledger.sources.api_pages import deduplicate_per_run, unreadable_pages
from rackledger.sources.endpoints import storage
from rackledger.sources.iostat import parse_dumps, get_valid_dumps
from rackledger.sources.landing import Landing
from tests.support import rows


@pytest.fixture
def landing(spark, test_data):
    return Landing(spark, str(test_data / "sf0.001"))


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan_text: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE))


def get_pushed_filters(plan_text: str) -> str:
    return " ".join(re.findall(r"^PushedFilters: .*", plan_text, re.MULTILINE))


def test_pages_are_parsed_once_and_endpoint_filter_is_pushed_down(landing, plan):
    pages_df = landing.table("api_pages")
    for df in (
        deduplicate_per_run(pages_df, storage.SWITCH_PORTS),
        unreadable_pages(pages_df, storage.SWITCH_PORTS),
        extract_energy_readings(pages_df, QUARTER_HOUR),
    ):
        plan_text = plan(df)
        assert plan_text.count("parseJson(concat([, body") == 1
        assert "EqualTo(endpoint," in get_pushed_filters(plan_text)


def test_dumps_are_parsed_once(landing, plan):
    assert (
        plan(get_valid_dumps(parse_dumps(landing.files("iostat")))).count("from_xml")
        == 1
    )


def test_latest_poll_filter_is_pushed_down_and_annotation_is_pruned(landing, plan):
    plan_text = plan(
        flatten_vm_polls(newest_poll(landing.table("vm_polls"))).select("vm_name")
    )
    assert "In(collection_timestamp" in get_pushed_filters(plan_text)
    assert "annotation" not in plan_text


def test_dashboard_pushes_down_time_range_and_entity_type_filters(spark, landing, plan):
    pushed_filters = get_pushed_filters(
        plan(dashboard_metric_series(spark, landing.root))
    )
    assert pushed_filters.count("GreaterThanOrEqual(collection_timestamp") == 3
    assert (
        "EqualTo(entity_type,vm)" in pushed_filters
        and "EqualTo(entity_type,host)" in pushed_filters
    )


def test_arrays_and_copartitioned_keys_add_no_shuffles(spark, landing, plan):
    assert count_shuffles(plan(host_capacity_status(spark, landing.root))) == 1
    assert count_shuffles(plan(build_device_rows(landing.table("monitor_polls")))) == 1
    assert (
        count_shuffles(
            plan(vm_metrics_wide(spark, landing.root, metrics=["cpu_usage_avg"]))
        )
        == 1
    )
    for report in (vm_metrics_wide, host_metrics_wide, perf_window_stats):
        assert count_shuffles(plan(report(spark, landing.root))) == 1
    # One shuffle for the hosts and one for their counters; the join adds none.
    assert count_shuffles(plan(host_health_status(spark, landing.root))) == 2


def test_large_name_lookup_contains_only_referenced_objects(landing, monkeypatch):
    monkeypatch.setattr("rackledger.operators.lookup.MAX_BROADCAST_BYTES", -1)
    vms_df = landing.table("vm_polls")
    lookup_keys = rows(
        build_name_lookup(vms_df, landing.table("inventory_scans"), ["cluster"]),
        "vcenter_uuid",
        "moid",
    )
    assert lookup_keys and set(lookup_keys) <= set(
        rows(vms_df, "vcenter_uuid", "cluster_moid")
    )


def test_series_are_shuffled_once_when_joined_to_polls(
    spark, landing, plan, monkeypatch
):
    monkeypatch.setattr(
        "rackledger.plans.virtualization.counters.checkpointed", lambda df: df
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        series, _ = CounterSeries.landed(landing).split_by_poll(
            landing.table("vm_polls"), "vm"
        )
        # One shuffle for the series and one for the polls' join keys.
        assert count_shuffles(plan(series.rows)) == 2
