"""tallyspark: event snapshots, access-log ingest and OpenAPI example filling on Spark.

The package is a set of DataFrame -> DataFrame functions with I/O at the edges:

- ``functions``: column expressions (upper-case keys, minute stamps, the access-log
  grammar, JSON envelope checks, example constants).
- ``operators``: relational building blocks (snapshot aggregates, log parsing,
  the OpenAPI schema walk and example fold, traffic reports).
- ``sources``: table schemas, readers and sinks (create-if-absent, append by name,
  partition overwrite).
- ``plans``: end-to-end jobs composed from the above.
- ``streaming``: Structured Streaming versions of the snapshot and ingest jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "session"]
