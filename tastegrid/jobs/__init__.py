"""Batch jobs that write tables: daily refresh, incremental merges and table maintenance."""
