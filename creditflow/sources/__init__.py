"""Reading raw tables and writing results."""

from creditflow.sources.tables import TableSource, read_table, scan_table

__all__ = ["TableSource", "read_table", "scan_table"]
