"""Spark jobs that transform raw datacenter telemetry into warehouse tables and reports.

The package is layered; each layer imports only from those listed before it:

``functions``   column expressions: payload casting, units, threshold bands, timestamps, strings and arrays
``operators``   generic DataFrame operators: deduplication, merging, numbering, hierarchy traversal, deltas
``sinks``       warehouse tables, file exports and the relational database loader
``sources``     landing zone readers and payload parsers
``plans``       batch jobs, grouped by domain
``streaming``   streaming jobs

``session``, ``folders`` and ``jobs`` are shared by all layers. On top, ``views`` exposes tables and reports to SQL, and
``cli`` is the command-line interface. ``llm`` holds optional operators for text corpora; no other layer depends on it.
"""

__version__ = "0.1.0"
