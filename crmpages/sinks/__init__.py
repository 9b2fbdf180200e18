"""Writers: versioned table publishing and plain exports."""

from crmpages.sinks.tables import publish_tables, read_published
from crmpages.sinks.writers import append_rows, pad_to, replace_table, write_clustered

__all__ = ["publish_tables", "read_published", "append_rows", "pad_to", "replace_table", "write_clustered"]
