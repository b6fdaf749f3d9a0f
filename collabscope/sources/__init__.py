"""Sources and sinks: Parquet tables, delimited exports, nested works, Arrow IPC files."""
