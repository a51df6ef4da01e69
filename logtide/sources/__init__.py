"""Readers and writers: Parquet tables, text logs, count files, the log table, JDBC."""
