"""Storage for date-partitioned fact tables, published dimensions and the run log."""

from tallyhouse.sinks.warehouse import Warehouse

__all__ = ["Warehouse"]
