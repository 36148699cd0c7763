"""Sources and sinks: Parquet tables, dated lake snapshots, JDBC, HTTP and files."""
