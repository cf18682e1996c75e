"""Sources and sinks: Parquet source folders, CSV, JDBC and the stored layers."""
