"""Tests for dashboard panels served from the published views."""

from pathlib import Path

import pytest

from rackledger import cli
from rackledger.plans.virtualization import listings, rankings
from rackledger.plans.virtualization.counters import CPU_USAGE, MEMORY_USAGE
from rackledger.plans.virtualization.latest_views import (
    PublishedViews,
    latest_views_refresh,
)
from rackledger.plans.virtualization.serving import (
    PANELS,
    query_panel,
    dashboard_serving_cycle,
)
from rackledger.session import run_concurrently
from rackledger.sinks.tables import SnapshotTable
from rackledger.sinks.warehouse import Warehouse
from tests.builders import at, make_scanned_object, series, vm
from tests.support import assert_same_rows, corrupt_data_files, list_data_files, rows


@pytest.fixture(scope="module")
def sample(test_data):
    return str(test_data / "sf0.001")


@pytest.fixture(scope="module")
def published(spark, sample, tmp_path_factory):
    """Publish the sample's views to a warehouse and corrupt all other tables so only the views are readable."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("views")))
    latest_views_refresh(spark, sample, warehouse.root)
    for table_dir in Path(warehouse.root).iterdir():
        if list_data_files(table_dir) and not table_dir.name.endswith("_latest"):
            corrupt_data_files(table_dir)
    return warehouse


@pytest.fixture(scope="module")
def answers(spark, published):
    views = PublishedViews(published)
    return dict(
        zip(
            PANELS,
            run_concurrently(
                spark, lambda panel: query_panel(views, panel).toArrow(), PANELS
            ),
        )
    )


def test_panel_row_numbers_are_consecutive_from_one(answers):
    for panel, result in answers.items():
        assert sorted(result["row_no"].to_pylist()) == list(
            range(1, max(1, result.num_rows) + 1)
        ), panel


def test_kpi_tiles_match_results_computed_from_history(spark, sample, answers):
    (overall,) = (
        rankings.fleet_kpis(spark, sample)
        .where("scope = 'ALL'")
        .drop("scope")
        .collect()
    )
    for tile, value in overall.asDict().items():
        assert rows(answers[tile.replace("powered_on_vms", "powered_on")]) == [
            (1, value)
        ], tile


def test_rankings_match_results_computed_from_history(spark, sample, answers):
    column_mapping = {"rank_no": "row_no", "memory_percent": "value"}
    top_memory_df = rankings.top_vms_by_memory(spark, sample).withColumnsRenamed(
        column_mapping
    )
    assert_same_rows(answers["top_memory"].select(top_memory_df.columns), top_memory_df)
    consumers = rows(rankings.top_cpu_consumers(spark, sample))
    for level, panel in {
        "vm": "top_cpu",
        "host": "top_host_cpu",
        "cluster": "top_cluster_cpu",
    }.items():
        actual = rows(
            answers[panel].select(["row_no", "vcenter_uuid", f"{level}_moid", "value"])
        )
        assert actual == [
            pytest.approx(row[1:]) for row in consumers if row[0] == level
        ]


@pytest.mark.parametrize("level", ["vm", "host", "cluster", "datacenter"])
def test_listings_match_results_computed_from_history(spark, sample, answers, level):
    actual = answers[f"{level}_listing"]
    expected = getattr(listings, f"{level}_fleet_listing")(spark, sample)
    common_columns = [name for name in actual.column_names if name in expected.columns]
    assert len(common_columns) >= actual.num_columns - 2
    assert_same_rows(actual.select(common_columns), expected.select(common_columns))


def test_name_filter_applies_before_counting_and_ranking(published, answers, capsys):
    views = PublishedViews(published)
    top_vm_names = answers["top_memory"]["vm_name"].to_pylist()
    name = next(
        name
        for (name,) in rows(views["vm_metrics_latest"], "vm_name")
        if name and name not in top_vm_names
    )
    assert (1, name) in rows(
        query_panel(views, "top_memory", [name]), "row_no", "vm_name"
    )
    assert rows(query_panel(views, "vms", [name])) == [
        (1, answers["vm_listing"]["vm_name"].to_pylist().count(name))
    ]
    assert rows(query_panel(views, "cluster_hosts", ["no such cluster"])) == [(1, 0)]
    cli.main(["panel", "vm_listing", "--warehouse", published.root, "--names", name])
    assert name in capsys.readouterr().out


def test_panel_results_change_only_on_refresh_and_counters_may_lag_polls(
    spark, land, warehouse
):
    landing = land(
        vm_polls=[
            vm("vm-1", 0, config={"name": "then"}),
            vm("vm-1", 15),
            vm("vm-2", 15, runtime=None),
            vm("vm-1", 30),
        ],
        perf_series=[
            series("vm-1", MEMORY_USAGE, [5000], 0),
            series("vm-2", CPU_USAGE, [7], 15, landed_at=at(25)),
        ],
        inventory_scans=[make_scanned_object("cl", "cluster", landed_at=at(25))],
    )
    result = dashboard_serving_cycle(spark, landing, warehouse.root, cuts=[at(20)])
    assert rows(
        result,
        "refresh_no",
        "panel",
        "value",
        "collection_timestamp",
        "vm_name",
        "cluster_name",
    ) == [
        (1, "powered_on", 1, None, None, None),
        (1, "top_cpu", None, at(0), "then", None),
        (1, "top_memory", 50, at(0), "then", None),
        (1, "vms", 2, None, None, None),
        (2, "powered_on", 1, None, None, None),
        (2, "top_cpu", 7, at(15), "vm-2", "cl"),
        (2, "top_memory", 0, at(15), "vm-2", "cl"),
        (2, "vms", 1, None, None, None),
    ]
    # A partial refresh that has written only one view is not yet visible to readers.
    warehouse.store(
        SnapshotTable("vm_latest"), PublishedViews(warehouse)["vm_latest"].limit(0)
    )
    assert rows(query_panel(PublishedViews(warehouse), "vms"), "value") == [(1,)]
