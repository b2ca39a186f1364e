"""Readers and writers: Parquet tables, workbook sheets, typed poll rows, report sinks."""
