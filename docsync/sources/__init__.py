"""Sources: declared-schema table reads, JDBC reads and streaming reads."""

from docsync.sources.schemas import SCHEMAS, SOURCE_TABLES
from docsync.sources.tables import Tables, read_checked, read_table

__all__ = ["SCHEMAS", "SOURCE_TABLES", "Tables", "read_checked", "read_table"]
