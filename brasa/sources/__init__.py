"""Sources and sinks: declared table schemas, Parquet scans, CSV and JSON exchange."""
