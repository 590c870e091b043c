"""Table schemas, table readers and the landed-document parser."""

from bowser.sources.tables import TABLE_SCHEMAS, read_table

__all__ = ["TABLE_SCHEMAS", "read_table"]
