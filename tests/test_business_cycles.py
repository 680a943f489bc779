"""Tests for incremental service desk and CRM loads. All people and customers are fictitious."""

from rackledger.plans.business import backlog, prices, service_desk
from rackledger.plans.business.crm_sync import ORDER_LINES
from rackledger.plans.business.valuation import VALUATION, sales_valuation_cycle
from rackledger.plans.business.workload import WORKLOAD, service_desk_delivery_cycle
from rackledger.plans.ingest.archive import PAGE_ARCHIVE
from rackledger.plans.quarantine import get_rejected_pages_table
from rackledger.sources.endpoints import itsm
from rackledger.sources.endpoints.crm import LABEL_SUFFIX
from tests.builders import at, make_api_page
from tests.support import rows, stopping


def incident(ticket_id, user_id, updated_minute, **fields):
    return {
        "TicketId": ticket_id,
        "OrgUserId": user_id,
        "LastUpdatedDate": at(updated_minute).isoformat(),
        **fields,
    }


def test_users_join_to_tickets_across_batches(spark, land, warehouse):
    created_field = {"CreatedDate": at(days=-1).isoformat()}
    tickets = [
        incident(1, 7, 20, IsActive=False, **created_field),
        incident(2, 7, 10, **created_field),
        incident(3, 8, -2000),
    ]
    requests = [
        {"ServiceRequestId": 1, "RequesterId": user, "RequestDate": at(5).isoformat()}
        for user in (9, None)
    ]
    first_batch = land(
        api_pages=[
            make_api_page("itsm/incidents", tickets, 30),
            make_api_page("itsm/requests", requests, 30),
        ]
    )
    users = [{"UserId": "7.0", "FullName": "Ada", "IsEnabled": False}, {"UserId": 5}]
    late_page = make_api_page(
        "itsm/incidents",
        [incident(1, 7, 0, IsActive=True, **created_field)],
        0,
        landed_at=at(99),
    )
    second_batch = land(
        api_pages=[
            make_api_page("itsm/users", users),
            late_page,
            make_api_page("itsm/users", [], http_status=503),
        ]
    )

    rows_before_failure = rows(
        service_desk_delivery_cycle(spark, first_batch, warehouse.root, cuts=())
    )
    with stopping(before=service_desk.TABLES[itsm.USERS]):
        service_desk_delivery_cycle(spark, second_batch, warehouse.root, cuts=())
    assert rows(WORKLOAD.read(warehouse)) == rows_before_failure
    assert rows(
        service_desk_delivery_cycle(spark, second_batch, warehouse.root, cuts=())
    ) == [
        ("", False, None, None, None, 0, 1, 1, at(5), at(5)),
        ("5", True, None, None, None, 0, 0, 0, None, None),
        ("7", True, "Ada", None, False, 2, 0, 1, at(days=-1), at(20)),
    ]
    assert PAGE_ARCHIVE.read(warehouse).count() == 5
    assert rows(get_rejected_pages_table("itsm").read(warehouse), "problem") == [
        ("failed",)
    ]

    joined_df = service_desk.tickets_with_users(
        spark, "unused", desk_warehouse=warehouse.root
    )
    expected = [("incident", 1, "Ada"), ("incident", 2, "Ada"), ("request", 1, None)]
    assert rows(joined_df, "ticket_type", "ticket_id", "full_name") == expected
    backlog_df = backlog.incident_backlog_daily(
        spark, "unused", desk_warehouse=warehouse.root
    )
    assert rows(backlog_df, "report_date", "backlog") == [
        (at(days=offset).date(), size) for offset, size in enumerate([1, 3, 2], -2)
    ]


def currency(name):
    return {f"_transactioncurrencyid_value{LABEL_SUFFIX}": name}


def line(line_id, product, quantity, amount, **fields):
    return dict(
        salesorderdetailid=line_id,
        _productid_value=product,
        quantity=quantity,
        extendedamount=amount,
        **fields,
    )


def test_valuation_joins_prices_to_orders_across_batches(spark, land, warehouse):
    sale = {
        "salesorderid": "o1",
        "statecode": 3,
        "_customerid_value": "a",
        "submitdate": "2025-01-01T01:00:00+03:00",
    }
    sale |= currency("EUR")
    mixed_order_lines = [
        line("l4", "p", 1, 4),
        line("l5", "p", 1, 1000, _salesorderid_value="open"),
    ]
    orders = [
        sale
        | {"order_details": [line("l1", "p", 2, 30), line("l2", "unpriced", 1, 5)]},
        {"salesorderid": "o2", "statecode": 4, "order_details": mixed_order_lines},
        {
            "salesorderid": "open",
            "statecode": 0,
            "order_details": [line("l6", "p", 1, 1000)],
        },
    ]
    older_version = sale | {
        "order_details": [line("l1", "p", 99, 999), line("l3", "p", None, 1)]
    }
    price_lists = [
        ("cheap", 0, "EUR"),
        ("dear", 0, "EUR"),
        ("retired", 1, "EUR"),
        ("abroad", 0, "USD"),
        ("blank", 0, None),
    ]
    amounts = [
        ("cheap", 10),
        ("cheap", 0),
        ("dear", 12),
        ("retired", 1),
        ("abroad", 2),
        ("blank", 3),
    ]
    price_rows = [
        {
            "productpricelevelid": str(index),
            "_pricelevelid_value": name,
            "_productid_value": "p",
            "amount": amount,
        }
        for index, (name, amount) in enumerate(amounts)
    ]
    second_batch = land(
        api_pages=[
            make_api_page("crm/salesorders", [older_version], 0, landed_at=at(99)),
            make_api_page(
                "crm/accounts",
                [
                    {"accountid": "a", "name": name, "statecode": state}
                    for state, name in enumerate("AB")
                ],
            ),
            make_api_page(
                "crm/products",
                [{"productid": "p", "name": "Retired product", "statecode": 1}],
            ),
            make_api_page(
                "crm/pricelevels",
                [
                    {"pricelevelid": key, "statecode": state} | currency(code)
                    for key, state, code in price_lists
                ],
            ),
            make_api_page("crm/productpricelevels", price_rows),
        ]
    )

    first_batch = land(api_pages=[make_api_page("crm/salesorders", orders, 30)])
    rows_before_failure = rows(
        sales_valuation_cycle(spark, first_batch, warehouse.root, cuts=())
    )
    with stopping(before=ORDER_LINES):
        sales_valuation_cycle(spark, second_batch, warehouse.root, cuts=())
    assert rows(VALUATION.read(warehouse)) == rows_before_failure
    assert rows(
        sales_valuation_cycle(spark, second_batch, warehouse.root, cuts=())
    ) == [
        ("", "", 0, None, 1, 4, 0, 0, 0),
        ("a", "EUR", 2024, "A", 3, 36, 2, 31, 20),
    ]
    catalog_df = prices.price_catalog_export(
        spark, "unused", warehouse.root, crm_warehouse=warehouse.root
    )
    assert rows(catalog_df) == rows(prices.price_catalog_export(spark, second_batch))
    assert set(rows(catalog_df, "product_name")) == {("Retired product",)}
