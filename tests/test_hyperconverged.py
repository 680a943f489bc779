from rackledger.plans.hyperconverged import protection, snapshots
from tests.builders import at, make_api_page
from tests.support import rows


def cpu_stats(uuid, values, successful=True):
    return {
        "uuid": uuid,
        "metric": "hypervisor_cpu_usage_ppm",
        "successful": successful,
        "values": values,
    }


def test_scheduled_snapshots_are_stored_once_and_unscheduled_snapshots_per_run(
    spark, land, warehouse
):
    def make_run_pages(minute, state):
        vms = [{"vm_name": "b"}, {"vm_name": " None "}, {"vm_name": "a"}]
        snapshot_records = [
            {
                "snapshot_id": "1",
                "protection_domain_name": "daily",
                "state": state,
                "vms": vms,
            },
            {"snapshot_id": "1", "protection_domain_name": "manual", "state": state},
        ]
        schedule = {
            "id": "s",
            "pd_name": "daily",
            "every_nth": 0,
            "start_times_in_usecs": [0, 5],
        }
        return [
            make_api_page("nutanix/snapshots", snapshot_records, minute),
            make_api_page("nutanix/schedules", [schedule], minute),
        ]

    first_run = make_run_pages(0, "AVAILABLE")
    snapshots.hci_snapshot_schedule_load(
        spark, land(api_pages=first_run), warehouse.root
    )
    result = snapshots.hci_snapshot_schedule_load(
        spark,
        land(api_pages=first_run + make_run_pages(1440, "EXPIRED")),
        warehouse.root,
    )
    assert rows(
        result,
        "schedule_id",
        "fetched_at",
        "state",
        "vm_names",
        "every_nth",
        "first_start_at",
    ) == [
        (None, at(0), "AVAILABLE", "", None, None),
        (None, at(1440), "EXPIRED", "", None, None),
        ("s", at(0), "AVAILABLE", "b, a", None, None),
    ]


def test_protection_audit_uses_latest_successful_run_per_endpoint(spark, land):
    def make_snapshot(snapshot_id, domain, *vm_names, state="AVAILABLE", minute=None):
        micros = 0 if minute is None else int(at(minute).timestamp()) * 10**6
        base_fields = {
            "snapshot_id": snapshot_id,
            "protection_domain_name": domain,
            "snapshot_create_time_usecs": micros,
        }
        return base_fields | {
            "state": state,
            "vms": [{"vm_name": name} for name in vm_names],
        }

    vms = [
        {"uuid": str(i), "vmName": name}
        for i, name in enumerate(["db", "db", "None", "web", None])
    ]
    snapshot_records = [
        make_snapshot("1", "daily", "web"),
        make_snapshot("1", "daily", "db", "db", None, minute=-60),
        make_snapshot("2", "daily", "db", minute=1),
        make_snapshot("1", "paused", "db", "None"),
        make_snapshot("3", "daily", "web", state="EXPIRED"),
    ]
    schedules = [
        {"id": "a", "pd_name": "daily"},
        {"id": "b", "pd_name": "paused", "suspended": "True"},
    ]
    pages = [
        make_api_page("nutanix/vms", [{"uuid": "gone"}], -60),
        make_api_page("nutanix/vms", vms),
        make_api_page("nutanix/snapshots", snapshot_records, 5),
        make_api_page("nutanix/snapshots", [], 10, http_status=503),
        make_api_page("nutanix/schedules", schedules * 2, -60),
        make_api_page("nutanix/schedules", None, 10),
        make_api_page("nutanix/vms", vms[:1], source_host="wiped"),
        *(
            make_api_page("nutanix/snapshots", records, minute, source_host="wiped")
            for minute, records in enumerate([snapshot_records, []])
        ),
    ]
    assert rows(
        protection.hci_vm_protection_audit(spark, land(api_pages=pages)).drop(
            "vm_name", "fetched_at"
        )
    ) == [
        *(("source", uuid, 3, 1, at(1), -60, "protected") for uuid in "01"),
        ("source", "2", 1, 0, None, None, "unscheduled"),
        *(("source", uuid, 0, 0, None, None, "unprotected") for uuid in "34"),
        ("wiped", "0", 0, 0, None, None, "unprotected"),
    ]
