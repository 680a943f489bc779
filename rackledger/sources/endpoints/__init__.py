"""Definitions and record schemas of the API endpoints that collectors fetch.

To ingest a new field, add it to the endpoint's schema. To ingest a new resource, declare an ``Endpoint`` in the
product's module and add it to that module's ``ENDPOINTS``.
"""

from rackledger.sources.endpoints import backup, crm, hmc, itsm, redfish, storage

ALL_ENDPOINTS = [
    endpoint
    for product in (backup, crm, hmc, itsm, redfish, storage)
    for endpoint in product.ENDPOINTS
]
