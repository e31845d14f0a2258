"""I/O for text logs, Parquet tables, persisted state and working folders."""
