"""Readers of the CRM tables with their declared schemas."""

from crmpages.sources.readers import CrmSources, SchemaMismatch, read_table
from crmpages.sources.schemas import TABLE_SCHEMAS

__all__ = ["CrmSources", "SchemaMismatch", "read_table", "TABLE_SCHEMAS"]
