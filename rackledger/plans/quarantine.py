"""Quarantine API pages that a load cannot parse."""

from pyspark.sql import DataFrame

from rackledger.sinks.tables import SeriesTable
from rackledger.sources.api_pages import Endpoint, unreadable_pages


def get_rejected_pages_table(load_name: str) -> SeriesTable:
    """Return a load's table of failed and unparseable pages, stored in full with source, run time and ``problem``."""
    return SeriesTable(
        f"{load_name}_rejected_pages", ["fetched_at", "page_id"], "fetched_at"
    )


def build_quarantine_entry(
    load_name: str, pages: DataFrame, *endpoints: Endpoint
) -> dict[SeriesTable, DataFrame]:
    """Build the ``Warehouse.load`` entry that stores the endpoints' failed and unparseable pages."""
    return {get_rejected_pages_table(load_name): unreadable_pages(pages, *endpoints)}
