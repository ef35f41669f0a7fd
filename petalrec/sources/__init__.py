"""Readers and writers: input tables, processed datasets and model snapshots."""

from petalrec.sources.tables import SCHEMAS, read_stream, read_table

__all__ = ["SCHEMAS", "read_table", "read_stream"]
