"""Sources and sinks: Parquet tables, text datasets, tuple text and JSON lines."""
