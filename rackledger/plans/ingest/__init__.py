"""Product-independent ingestion: collector batch routing, and archiving and auditing of landed data."""
