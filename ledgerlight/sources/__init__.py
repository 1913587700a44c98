"""Data sources for the bank's tables: Parquet folders, JDBC databases and snapshots of either."""

__all__ = []
