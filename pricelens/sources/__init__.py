"""Readers: raw input tables and the gzip/JSON document splitter."""

from pricelens.sources.tables import RawTables
from pricelens.sources.splitter import SECTION_HEADER, SECTION_STATUS, split_documents

__all__ = ["RawTables", "SECTION_HEADER", "SECTION_STATUS", "split_documents"]
