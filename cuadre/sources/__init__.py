"""Raw sources: declared schemas, checked reads and the FX feed parser."""

from .catalog import SchemaMismatch, read_source, read_sources, source_path
from .schemas import SCHEMAS

__all__ = ["SCHEMAS", "SchemaMismatch", "read_source", "read_sources", "source_path"]
