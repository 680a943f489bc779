"""Tests for the CRM and service desk jobs. All person and company names are fictitious."""

import logging
from datetime import date
from decimal import Decimal

from rackledger.plans.business import (
    backlog,
    categories,
    crm_sync,
    customers,
    potential,
    prices,
    service_desk,
)
from rackledger.sources.endpoints import itsm
from rackledger.sources.endpoints.crm import LABEL_SUFFIX
from tests.builders import at, host, make_api_page, vm
from tests.support import assert_same_rows, read_export_json, read_export_text, rows


def account(accountid, name, statecode=0):
    return {"accountid": accountid, "name": name, "statecode": statecode}


def product(productid, name=None):
    return {"productid": productid, "name": name, "statecode": 0}


def order(order_id, *lines, statecode=3, **fields):
    details = [
        {"salesorderdetailid": f"{order_id}/{index}", **line}
        for index, line in enumerate(lines)
    ]
    return {
        "salesorderid": order_id,
        "statecode": statecode,
        "order_details": details,
        **fields,
    }


def registered_vm(vm_id, label, instance_uuid=None):
    return {
        "id": vm_id,
        "vcpus": 2,
        "custom_fields": {"musteri": label, "config_instance_uuid": instance_uuid},
    }


def alias(accountid, source, label):
    return {
        "crm_accountid": accountid,
        "crm_account_name": "stale",
        "vm_customer_label": label,
        "notes": "kept",
        "alias_source": source,
        "created_at": at(-99),
        "updated_at": at(-99),
    }


def mapping(productid, layer, page_key, entered_by="auto"):
    return {
        "productid": productid,
        "layer": layer,
        "page_key": page_key,
        "entered_by": entered_by,
    }


def service_page(page_key, unit=" "):
    return {
        "page_key": page_key,
        "category_label": "label",
        "gui_tab_binding": "tab",
        "resource_unit": unit,
    }


def test_deactivated_account_keeps_last_active_version(spark, land, warehouse, caplog):
    active = account("a", " Acme ") | {
        "_ownerid_value": "o",
        f"_ownerid_value{LABEL_SUFFIX}": "Owner",
    }
    pages = [
        make_api_page("crm/accounts", [active, account("", "no id")], 0),
        make_api_page("crm/accounts", [account("a", "x", 1)], 60),
    ]
    with caplog.at_level(logging.INFO, "rackledger"):
        result = crm_sync.crm_master_data_sync(
            spark, land(api_pages=pages), warehouse.root
        )
    assert rows(result, "name", "lookup_id", "lookup_name", "collection_time") == [
        (" Acme ", "o", "Owner", at(0))
    ]
    assert "crm/accounts: 3 records fetched, 1 emitted" in caplog.messages
    assert "crm/products: 0 records fetched, 0 emitted" in caplog.messages
    (emitted,) = read_export_json(warehouse, crm_sync.MASTER_RECORDS.name)
    assert (emitted["data_type"], emitted["statecode"], "accountnumber" in emitted) == (
        "crm_accounts",
        0,
        False,
    )


def test_incremental_order_sync_matches_single_batch(spark, land, warehouse):
    first_page = make_api_page(
        "crm/salesorders",
        [order("undated", {}), order(None, {"_salesorderid_value": "own"})],
        0,
    )
    boundary_time = at(60, days=-1).isoformat()
    stale_time = at(59, days=-1).isoformat()
    later_orders = [
        order("edge", modifiedon=boundary_time),
        order("stale", modifiedon=stale_time),
        order("open", statecode=0),
    ]
    pages = [first_page, make_api_page("crm/salesorders", later_orders, 60)]

    single_batch_df = crm_sync.crm_sales_order_sync(spark, land(api_pages=pages))
    assert rows(single_batch_df, "record_type", "salesorderid") == [
        ("line", "own"),
        ("line", "undated"),
        ("order", "edge"),
        ("order", "undated"),
    ]
    for page in pages:
        incremental_df = crm_sync.crm_sales_order_sync(
            spark, land(api_pages=[page]), warehouse.root
        )
    assert_same_rows(incremental_df, single_batch_df)

    snapshot_df = crm_sync.crm_sales_order_sync(
        spark, land(api_pages=pages), full_snapshot=True, include_active=True
    )
    assert snapshot_df.where("record_type = 'order'").count() == 4


def test_alias_merge_matches_normalized_names_and_preserves_manual_aliases(
    spark, land, warehouse
):
    names = {"auto": " Acme  Corp", "manual": "Acme Corp", "z": "Zed", "b": "Bee"}
    landing = land(
        api_pages=[
            make_api_page("crm/accounts", [account(*pair) for pair in names.items()]),
            make_api_page(
                "netbox/vms",
                [registered_vm(1, "acme corp"), registered_vm(2, "ACME\tCORP ")],
            ),
        ],
        customer_aliases=[
            alias("auto", "auto", "stale"),
            alias("manual", "manual", None),
            alias("gone", "auto", "x"),
        ],
    )
    result = customers.customer_alias_merge(spark, landing, warehouse.root, as_of=at(0))
    assert rows(
        result,
        "crm_accountid",
        "vm_customer_label",
        "notes",
        "created_at",
        "updated_at",
        "unmatched",
    ) == [
        ("auto", "ACME\tCORP ", "kept", at(-99), at(0), False),
        ("b", None, None, at(0), at(0), True),
        ("gone", "x", "kept", at(-99), at(-99), False),
        ("manual", None, "kept", at(-99), at(-99), False),
        ("z", None, None, at(0), at(0), True),
    ]
    unmatched = read_export_text(warehouse, customers.UNMATCHED_ALIASES.name)
    assert 0 < unmatched.index("Bee") < unmatched.index("Zed")

    rerun_df = customers.customer_alias_merge(
        spark, landing, warehouse.root, as_of=at(60)
    )
    assert rows(rerun_df.where("crm_accountid = 'b'"), "created_at", "updated_at") == [
        (at(0), at(60))
    ]


def test_accounts_with_same_label_share_vms_without_join_fanout(spark, land):
    sale = order(
        "o",
        {"quantity": "2.5"},
        {"quantity": "n/a"},
        {"quantity": 9, "salesorderdetailid": ""},
    )
    landing = land(
        api_pages=[
            make_api_page(
                "crm/accounts",
                [account("a", "Acme"), account("b", "Other"), account("c", "acme")],
            ),
            make_api_page(
                "netbox/vms",
                [registered_vm(vm_id, "ACME", "uuid-vm-1") for vm_id in (1, 2)],
            ),
            make_api_page("crm/salesorders", [sale | {"_customerid_value": "a"}]),
        ],
        customer_aliases=[alias("b", "manual", "acme"), alias("c", "manual", None)],
        vm_polls=[
            vm("vm-1", minute, quick_stats={"cpu_usage_mhz": minute})
            for minute in (0, 15, 15)
        ],
    )
    assert rows(
        customers.customer_footprint_vs_sales(spark, landing).drop("account_name")
    ) == [
        ("a", 2, 4, 1, 15, 1, 2.5),
        ("b", 2, 4, 1, 15, 0, 0.0),
        ("c", 0, 0, 0, 0, 0, 0.0),
    ]


def test_override_without_category_falls_back_to_base_mapping(spark, land):
    landing = land(
        api_pages=[
            make_api_page(
                "crm/products",
                [product("hollow"), product("unmapped"), product("unlisted")],
            )
        ],
        product_mappings=[
            mapping("hollow", "override", None),
            mapping("hollow", "yaml", "compute"),
            mapping("unmapped", "legacy", "compute"),
            mapping("unlisted", "yaml", "no such page"),
        ],
        service_pages=[service_page("compute", " core "), service_page("other")],
    )
    result = categories.product_category_mapping(spark, landing)
    assert rows(
        result, "productid", "category_code", "mapping_source", "resource_unit"
    ) == [
        ("hollow", "compute", "override", "core"),
        ("unmapped", "other", "default", "Adet"),
    ]


def test_mapping_migration_is_idempotent(spark, land, warehouse):
    shared_inputs = {
        "api_pages": [
            make_api_page(
                "crm/products",
                [product("both", "Zerto Replication, VEEAM replication")],
            )
        ],
        "service_pages": [service_page("compute")],
    }
    mappings = [
        mapping("both", "yaml", "virt_classic"),
        mapping("both", "legacy", "Compute", "manual"),
        mapping("taken", "override", "compute"),
        mapping("taken", "legacy", None, "manual"),
        mapping("automatic", "legacy", "compute"),
    ]
    result = categories.product_mapping_migration(
        spark, land(product_mappings=mappings, **shared_inputs), warehouse.root
    )
    assert rows(result) == [
        ("both", "override", "other", "Compute", "imported"),
        ("both", "yaml", "backup_veeam", "virt_classic", "moved"),
        ("taken", "override", "compute", "compute", "kept"),
    ]
    migrated_mappings = (
        categories.MIGRATED_MAPPINGS.read(warehouse).toArrow().to_pylist()
    )
    rerun_df = categories.product_mapping_migration(
        spark, land(product_mappings=migrated_mappings, **shared_inputs)
    )
    assert rows(rerun_df, "productid", "layer", "page_key") == rows(
        result, "productid", "layer", "page_key"
    )


def test_sales_use_utc_dates_and_per_line_rounding(spark, land):
    lines = [
        {"_productid_value": "p", "extendedamount": amount}
        for amount in (1.005, "1.005", "n/a")
    ]
    orders = [
        order(
            "recent",
            *lines,
            fulfilldate="never",
            submitdate="2024-07-01T03:00:00+03:00",
        ),
        order("old", lines[0], fulfilldate="2024-07-01T02:59:59+03:00"),
        order("undated", lines[0]),
    ]
    landing = land(
        api_pages=[
            make_api_page("crm/salesorders", orders),
            make_api_page("crm/products", [product("p")]),
        ]
    )
    assert rows(
        categories.revenue_by_category(spark, landing),
        "sale_month",
        "line_count",
        "revenue",
    ) == [
        (date(2024, 6, 1), 1, Decimal("1.01")),
        (date(2024, 7, 1), 3, Decimal("2.02")),
    ]
    assert rows(categories.unmapped_sold_products(spark, landing)) == [
        ("p", None, 1, date(2024, 7, 1), False)
    ]


def test_reports_on_synced_tables_include_all_batches(spark, land, warehouse):
    def make_order(order_id, *amounts):
        lines = [
            {"_productid_value": "p", "quantity": 1, "extendedamount": amount}
            for amount in amounts
        ]
        return order(
            order_id, *lines, modifiedon=at(0).isoformat(), _customerid_value="a"
        )

    master_pages = [
        make_api_page("crm/accounts", [account("a", "Acme")]),
        make_api_page("crm/products", [product("p", "Rack")]),
    ]
    crm_sync.crm_master_data_sync(spark, land(api_pages=master_pages), warehouse.root)
    first_page = make_api_page(
        "crm/salesorders", [make_order("kept", 1), make_order("cut", 10, 100)], 0
    )
    second_page = make_api_page(
        "crm/salesorders", [make_order("cut", 20), make_order("bare")], 60
    )
    for page in (first_page, second_page):
        landing = land(api_pages=[page], service_pages=[service_page("other")])
        crm_sync.crm_sales_order_sync(spark, landing, warehouse.root)

    def run_report(report_fn, *columns):
        return rows(report_fn(spark, landing, crm_warehouse=warehouse.root), *columns)

    assert run_report(
        categories.revenue_by_category, "order_count", "line_count", "revenue"
    ) == [(2, 2, Decimal(21))]
    assert run_report(
        categories.unmapped_sold_products, "product_name", "recent_orders"
    ) == [("Rack", 2)]
    assert run_report(
        categories.product_category_mapping, "product_name", "category_code"
    ) == [("Rack", "other")]
    footprint = run_report(
        customers.customer_footprint_vs_sales,
        "account_name",
        "order_count",
        "sold_quantity",
    )
    assert footprint == [("Acme", 3, 2.0)]


def test_catalog_export_fills_missing_names_and_quotes_special_characters(
    spark, land, warehouse
):
    price_rows = [
        {
            "productpricelevelid": "1",
            "_pricelevelid_value": "l",
            "_productid_value": "p",
            "amount": "2.5",
        },
        {
            "productpricelevelid": "2",
            "_pricelevelid_value": "unknown",
            "_productid_value": "",
            "amount": "n/a",
        },
    ]
    pages = [
        make_api_page("crm/productpricelevels", price_rows),
        make_api_page("crm/pricelevels", [{"pricelevelid": "l"}]),
        make_api_page("crm/products", [product("p", 'Ürün; 19" raf')]),
    ]
    prices.price_catalog_export(spark, land(api_pages=pages), warehouse.root)
    assert set(read_export_text(warehouse, prices.CATALOG.name).splitlines()) == {
        "productpricelevelid;list_name;product_name;unit;amount",
        '1;Bilinmeyen Liste;"Ürün; 19"" raf";Birim Yok;2.5',
        "2;unknown;;Birim Yok;0.0",
    }


def test_field_coverage_counts_null_valued_keys_as_present(spark, land):
    pages = [
        make_api_page(
            "crm/productpricelevels",
            [{"amount": None, "_uomid_value@any": "x"}, {"Amount": 1}],
        )
    ]
    covered_df = prices.price_field_coverage(spark, land(api_pages=pages)).where(
        "status = 'OK'"
    )
    assert rows(covered_df) == [("amount", 1, 2, "OK"), ("uomid_name", 1, 2, "OK")]


def test_ticket_sync_falls_back_on_empty_strings_and_can_skip_users(
    spark, land, warehouse
):
    now = at(0).isoformat()
    origin = {
        "OriginFromName": "",
        "Ticket_OriginFrom": {"TicketOriginFromName": "Portal"},
    }
    incident = {
        "TicketId": 1,
        "LastUpdatedDate": now,
        "IsActive": "false",
        "OrgUserId": "7",
        **origin,
    }
    incident |= {
        "TimesReopen": 0,
        "ClosedAndDoneDate": "2025-07-01T03:00:00+03:00",
        "TargetResolutionDate": "",
    }
    incident |= {
        "AgentId": "3",
        "AgentGroupName": "Network",
        "CategoryName": "VPN",
        "CompanyName": "",
    }
    request = {
        "ServiceRequestId": "1",
        "RequestDate": now,
        "Subject": "",
        "ServiceRequestName": "Access",
    }
    landing = land(
        api_pages=[
            make_api_page("itsm/incidents", [incident, {"TicketId": 2}]),
            make_api_page("itsm/requests", [request]),
            make_api_page("itsm/users", [{"UserId": 7, "SoftDeleted": True}]),
        ]
    )
    result = service_desk.itsm_ticket_sync(
        spark, landing, warehouse.root, skip_users=True
    )
    assert rows(result, "entity", "record_id", "subject", "origin", "is_active") == [
        ("incidents", 1, None, "Portal", False),
        ("requests", 1, "Access", None, None),
    ]
    stored_df = service_desk.TABLES[itsm.INCIDENTS].read(warehouse)
    assert rows(stored_df, "times_reopened", "closed", "target_resolution_date") == [
        (0, at(0), None)
    ]
    assert rows(
        stored_df, "agent_id", "agent_group_name", "category_name", "company_name"
    ) == [(3, "Network", "VPN", None)]
    emitted = read_export_json(warehouse, service_desk.EMITTED_RECORDS.name)
    assert {
        record["data_type"]: record.get("is_active", "omitted") for record in emitted
    } == {
        "itsm_incidents": False,
        "itsm_requests": "omitted",
    }
    assert rows(
        service_desk.tickets_with_users(spark, landing),
        "ticket_type",
        "ticket_id",
        "user_found",
    ) == [
        ("incident", 1, True),
        ("incident", 2, False),
        ("request", 1, False),
    ]


def test_price_lists_are_cross_checked_per_run(spark, land):
    references = [
        ("1", "used"),
        ("1", "used"),
        ("2", "used"),
        (None, "USED"),
        ("3", ""),
    ]
    pages = [
        make_api_page(
            "crm/pricelevels",
            [{"pricelevelid": name} for name in ("used", "used", "spare", "")],
        ),
        make_api_page(
            "crm/productpricelevels",
            [
                {"productpricelevelid": price_id, "_pricelevelid_value": list_id}
                for price_id, list_id in references
            ],
        ),
        make_api_page(
            "crm/productpricelevels",
            [{"productpricelevelid": "4", "_pricelevelid_value": "spare"}],
            minute=15,
        ),
    ]
    assert rows(
        prices.price_list_cross_check(spark, land(api_pages=pages)).drop("source_host")
    ) == [
        (at(0), "USED", "orphan", 0, 2, 2),
        (at(0), "spare", "unused", 0, 2, 2),
        (at(0), "used", "ok", 2, 2, 2),
        (at(15), "spare", "orphan", 1, 0, 1),
    ]


def test_incident_closes_at_start_of_trailing_inactive_versions(spark, land):
    def make_version(ticket_id, hours, is_active, **fields):
        return {
            "TicketId": ticket_id,
            "LastUpdatedDate": at(hours=hours).isoformat(),
            "IsActive": is_active,
            **fields,
        }

    versions = [
        *(
            make_version(1, hours, is_active)
            for hours, is_active in [
                (1, True),
                (2, False),
                (3, None),
                (49, False),
                (73, False),
            ]
        ),
        make_version(2, 5, False, CreatedDate=at(hours=50).isoformat()),
        make_version(3, 6, False),
        make_version(3, 6, True, PriorityName="High"),
    ]
    result = rows(
        backlog.incident_backlog_daily(
            spark, land(api_pages=[make_api_page("itsm/incidents", versions)])
        )
    )
    assert [(priority, day.day, *metrics) for priority, day, *metrics in result] == [
        ("", 1, 1, 0, 1, None, None),
        ("", 2, 0, 0, 1, None, None),
        ("", 3, 1, 2, 0, 24.0, 48.0),
        ("", 4, 0, 0, 0, None, None),
        ("High", 1, 1, 0, 1, None, None),
        *(("High", day, 0, 0, 1, None, None) for day in (2, 3, 4)),
    ]


def test_free_capacity_is_valued_at_lowest_active_price(spark, land):
    def make_price(price_id, price_list, amount, product_id="cpu"):
        keys = {
            "_pricelevelid_value": price_list,
            "_productid_value": product_id,
            f"_uomid_value{LABEL_SUFFIX}": "vCPU",
        }
        return {"productpricelevelid": price_id, "amount": amount, **keys}

    price_lists = [
        {"pricelevelid": name, "statecode": state}
        for name, state in [("plain", 0), ("old", 0), ("old", 1)]
    ]
    price_lists.append(
        {
            "pricelevelid": "euro",
            "statecode": 0,
            f"_transactioncurrencyid_value{LABEL_SUFFIX}": "EUR",
        }
    )
    offers = [
        ("euro", 3),
        ("euro", 2),
        ("euro", 0),
        ("euro", 1, "retired"),
        ("old", 1),
        ("plain", 5),
    ]
    pages = [
        make_api_page("crm/pricelevels", price_lists),
        make_api_page(
            "crm/products",
            [
                {"productid": "cpu", "statecode": 0},
                {"productid": "retired", "statecode": 1},
            ],
        ),
        make_api_page(
            "crm/productpricelevels",
            [make_price(price_id, *offer) for price_id, offer in enumerate(offers)],
        ),
    ]
    hosts = [host("host-1", hardware={"num_cpu_threads": 10, "memory_size": 2**30})] * 2
    vms = [
        vm("vm-1", config={"num_cpu": 4, "memory_size_mb": 1536}),
        vm("t", config={"num_cpu": 9, "template": True}),
    ]
    result = potential.datacenter_sales_potential(
        spark, land(api_pages=pages, host_polls=hosts, vm_polls=vms)
    )
    assert [row[2:] for row in rows(result)] == [
        ("GB", "", 1.0, 1.5, 0.0, None, None),
        ("vCPU", "", 10.0, 4.0, 6.0, 5.0, 30.0),
        ("vCPU", "EUR", 10.0, 4.0, 6.0, 2.0, 12.0),
    ]
