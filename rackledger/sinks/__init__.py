"""Output sinks: warehouse tables, file exports and relational databases.

Writes are idempotent: retrying after a failure neither loses nor duplicates rows. Each table has one writer at a time.
"""
