"""Batch jobs for business data: CRM master data and sales, product categories, customers and service desk tickets."""

from datetime import timedelta

from rackledger.jobs import DEFAULT_AS_OF, Example

# Default cutoff times at which the incremental load cycles split a landing directory into batches.
DEFAULT_BATCH_CUTOFFS = Example(
    [DEFAULT_AS_OF - timedelta(hours=14), DEFAULT_AS_OF - timedelta(hours=2)]
)
