"""Sources: table scans, the price service and JDBC."""

from barkeep.sources.tables import read_project_table, read_table

__all__ = ["read_project_table", "read_table"]
