"""Sources and sinks: source tables, delivered CSV files, delivery records and Parquet layers."""
