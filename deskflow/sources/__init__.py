"""Inputs and outputs: declared-schema reads, the table store, exports."""

from deskflow.sources.tables import InputTables, read_declared, read_input

__all__ = ["InputTables", "read_declared", "read_input"]
