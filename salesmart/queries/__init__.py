"""Named queries over a folder of input tables.

Each query is a function ``(spark, root) -> DataFrame`` that reads the tables
it needs from ``root`` (``<root>/<table>.parquet``) and runs one job of the
library. Queries whose job writes (mart tables, snapshots, catalog tables)
write under a fresh folder of the session's checkpoint directory and return
what they wrote, read back. Reference SQL beside a query states, in DuckDB's
dialect over the same tables, what it must return.
"""
