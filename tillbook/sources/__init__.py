"""Sources and sinks: explicit schemas, Parquet and CSV I/O, and atomic publishing."""
