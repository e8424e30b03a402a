"""Input schemas, readers and writers."""

from ledgerscope.sources.schemas import SCHEMAS
from ledgerscope.sources.tables import read_table, Inputs

__all__ = ["SCHEMAS", "read_table", "Inputs"]
