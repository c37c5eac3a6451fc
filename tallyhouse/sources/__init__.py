"""Declared schemas and readers for the operational source tables."""

from tallyhouse.sources.tables import Sources

__all__ = ["Sources"]
