"""Table schemas and readers."""

from reviewdesk.sources.schemas import SCHEMAS
from reviewdesk.sources.tables import Tables, load_tables, read_table, tables_from_frames

__all__ = ["SCHEMAS", "Tables", "load_tables", "read_table", "tables_from_frames"]
