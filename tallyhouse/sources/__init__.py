"""Sources and sinks: Parquet layers, CSV files, catalog tables and external databases."""
