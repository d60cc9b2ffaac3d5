"""Sources and sinks: Parquet tables, dated snapshots, CSV exports and JDBC ranges."""
