"""Endpoint definitions for the CRM's OData API."""

from rackledger.functions.payload import DOUBLE, INT, TEXT, TIME, Fields
from rackledger.sources.api_pages import Endpoint, Envelope

ODATA_ENVELOPE = Envelope("value")

# Suffix of the OData annotation that holds a field's display label.
LABEL_SUFFIX = "@OData.Community.Display.V1.FormattedValue"


def get_lookup_key(name: str) -> str:
    """Return the payload key that holds a lookup field's ID."""
    return f"_{name}_value"


def _build_lookup_fields(*names: str) -> Fields:
    """Build two fields per lookup: its ID as ``<name>`` and its label as ``<name>_name``."""
    fields = {}
    for name in names:
        fields[get_lookup_key(name)] = TEXT.named(name)
        fields[get_lookup_key(name) + LABEL_SUFFIX] = TEXT.named(f"{name}_name")
    return fields


_STATE_FIELDS = {"statecode": INT, "statecode" + LABEL_SUFFIX: TEXT.named("state_text")}
_MODIFIED_FIELDS = {"modifiedon": TIME.named("modified_on")}

ACCOUNTS = Endpoint(
    "crm/accounts",
    ODATA_ENVELOPE,
    key="accountid",
    fields={
        "accountid": TEXT,
        "name": TEXT,
        "accountnumber": TEXT,
        **_build_lookup_fields("ownerid"),
        **_STATE_FIELDS,
        **_MODIFIED_FIELDS,
    },
)
PRODUCTS = Endpoint(
    "crm/products",
    ODATA_ENVELOPE,
    key="productid",
    fields={
        "productid": TEXT,
        "name": TEXT,
        "productnumber": TEXT,
        **_build_lookup_fields("defaultuomid"),
        **_STATE_FIELDS,
        **_MODIFIED_FIELDS,
    },
)
PRICE_LISTS = Endpoint(
    "crm/pricelevels",
    ODATA_ENVELOPE,
    key="pricelevelid",
    fields={
        "pricelevelid": TEXT,
        "name": TEXT,
        "exchangerate": DOUBLE,
        **_build_lookup_fields("transactioncurrencyid"),
        **_STATE_FIELDS,
        **_MODIFIED_FIELDS,
    },
)
PRICES = Endpoint(
    "crm/productpricelevels",
    ODATA_ENVELOPE,
    key="productpricelevelid",
    fields={
        "productpricelevelid": TEXT,
        "amount": DOUBLE,
        "pricingmethodcode": INT,
        "pricingmethodcode" + LABEL_SUFFIX: TEXT.named("pricingmethodcode_text"),
        **_build_lookup_fields(
            "pricelevelid",
            "productid",
            "uomid",
            "discounttypeid",
            "transactioncurrencyid",
        ),
        **_MODIFIED_FIELDS,
    },
)
ORDERS = Endpoint(
    "crm/salesorders",
    ODATA_ENVELOPE,
    key="salesorderid",
    fields={
        "salesorderid": TEXT,
        "name": TEXT,
        "ordernumber": TEXT,
        "totalamount": DOUBLE,
        "submitdate": TIME,
        "fulfilldate": TIME,
        **_build_lookup_fields("customerid", "transactioncurrencyid"),
        **_STATE_FIELDS,
        **_MODIFIED_FIELDS,
        "order_details": [
            {
                "salesorderdetailid": TEXT,
                "quantity": DOUBLE,
                "priceperunit": DOUBLE,
                "extendedamount": DOUBLE,
                **_build_lookup_fields("salesorderid", "productid"),
            }
        ],
    },
)

ENDPOINTS = [ACCOUNTS, PRODUCTS, PRICE_LISTS, PRICES, ORDERS]
