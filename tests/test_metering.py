"""Tests for per-customer usage metering. All customers are fictional."""

from datetime import date

from rackledger.functions.units import GB
from rackledger.plans.business.metering import customer_usage_daily
from tests.builders import make_api_page, vm
from tests.support import rows


def sized_vm(moid, minute, state="poweredOn", **config):
    config = {"instance_uuid": moid, "num_cpu": 4, "memory_size_mb": 2048, **config}
    return vm(
        moid,
        minute,
        config=config,
        runtime={"power_state": state},
        disk_usage={"committed": 10 * GB},
    )


def netbox_vm_pages(*assignments):
    custom_fields = (
        {"musteri": customer, "config_instance_uuid": uuid}
        for uuid, customer in assignments
    )
    return [
        make_api_page(
            "netbox/vms",
            [
                {"id": i, "custom_fields": fields}
                for i, fields in enumerate(custom_fields)
            ],
        )
    ]


def test_splits_intervals_at_midnight_and_does_not_bill_collector_outages(spark, land):
    polls = [
        sized_vm("a", -15),
        sized_vm("a", 30),
        sized_vm("a", 30),
        sized_vm("a", 90, "poweredOff"),
        sized_vm("a", 600, num_cpu=8),
    ]
    result = customer_usage_daily(
        spark,
        land(vm_polls=polls, api_pages=netbox_vm_pages(("a", "Acme"), ("a", " ACME "))),
    )
    assert rows(result) == [
        (date(2025, 6, 30), "registered", "acme", 1, 0.5, 2.0, 1.0, 5.0),
        (date(2025, 7, 1), "registered", "acme", 1, 0.75, 4.0, 1.5, 17.5),
    ]


def test_reports_disputed_and_unassigned_vms_once_and_excludes_templates(spark, land):
    unidentified_vm = sized_vm("c", 0, instance_uuid=None, num_cpu=None)
    template = sized_vm("d", 0, template=True)
    polls = [sized_vm("a", 0), sized_vm("b", 0), unidentified_vm, template]
    result = customer_usage_daily(
        spark,
        land(
            vm_polls=polls,
            api_pages=netbox_vm_pages(("a", "x"), ("a", "y"), (None, "z")),
        ),
    )
    assert rows(
        result, "usage_date", "attribution", "customer", "vm_count", "vcpu_hours"
    ) == [
        (date(2025, 6, 30), "disputed", None, 1, 1.0),
        (date(2025, 6, 30), "unassigned", None, 2, 1.0),
    ]
