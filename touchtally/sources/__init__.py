"""Readers for the Parquet tables, the CSV export and the daily partitions of the offer feeds."""
