"""Table sources and sinks: declared schemas, by-name scans, typed ingestion, writers."""
