"""Readers for the legacy registers, readings and upload tables."""

from gridmeter.sources.tables import Tables, load_table

__all__ = ["Tables", "load_table"]
