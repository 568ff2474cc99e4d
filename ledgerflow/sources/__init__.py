"""Sources and sinks: Parquet tables, text files and topics (a broker or a folder)."""
