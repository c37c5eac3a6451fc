"""Expose the warehouse star schema as SQL views."""

from __future__ import annotations

from tallyhouse.plans import facts
from tallyhouse.sinks.warehouse import Warehouse, with_placeholders


def create_views(warehouse: Warehouse) -> list[str]:
    """Register temporary views for the dimensions, fact tables and run log, and return their names.

    All dimension views reflect the same load. Call this again to pick up later loads.
    """
    release = warehouse.dimensions.latest()
    tables = {name: with_placeholders(release, name) for name in release.tables}
    for fact in (facts.ACCOUNT_BALANCES, facts.LOANS, facts.PAYMENTS):
        tables[fact.name] = warehouse.fact(fact).read()
    tables["etl_log"] = warehouse.run_log.read()

    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return sorted(tables)
