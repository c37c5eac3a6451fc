"""Run the nightly dimension and fact loads for one business date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from tallyhouse.errors import LoadError, OutOfOrderLoadError
from tallyhouse.functions.dates import from_date_id
from tallyhouse.jobs.dimensions import get_release_load_days, load_dimensions
from tallyhouse.jobs.facts import BALANCE_LOAD, DAILY_LOADS, LOAN_LOAD, PAYMENT_LOAD
from tallyhouse.plans.dimensions import ALL_DIMENSIONS, Dimension
from tallyhouse.session import run_concurrently
from tallyhouse.sinks import Warehouse
from tallyhouse.sources.tables import EXTRACTED_TABLES, Sources


def run_nightly(
    spark: SparkSession,
    day: date,
    source_dir: str,
    warehouse_dir: str,
    dimensions: Sequence[Dimension] = ALL_DIMENSIONS,
    *,
    expect_extracts: bool = False,
) -> Warehouse:
    """Run :func:`run_all_loads` for ``day``, or only the payment load if no table was extracted that day.

    With ``expect_extracts``, all four loads always run, so that a missing extract fails the run.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    if expect_extracts or _may_have_extracts(sources, day):
        run_all_loads(sources, warehouse, day, dimensions)
    else:
        PAYMENT_LOAD.run(sources, warehouse, day)
    return warehouse


def load_current_state(
    sources: Sources,
    warehouse: Warehouse,
    day: date,
    dimensions: Sequence[Dimension] = ALL_DIMENSIONS,
) -> None:
    """Run :func:`run_all_loads` on operational tables with no ``extract_date``, as the snapshot for ``day``.

    These tables cannot be checked against ``day``, so a date that is in the future in every time zone is
    rejected. So is one before the latest loaded date, which would overwrite past snapshots with newer data.
    """
    if day > date.today() + timedelta(days=1):
        raise LoadError(
            f"Cannot load the current state as that of {day}, which lies ahead"
        )
    if day < (latest_date := _get_latest_loaded_date(warehouse)):
        raise OutOfOrderLoadError(
            f"Cannot load the current state as that of {day}: that of {latest_date} is stored"
        )
    run_all_loads(sources.as_state_of(day), warehouse, day, dimensions)


def run_all_loads(
    sources: Sources,
    warehouse: Warehouse,
    day: date,
    dimensions: Sequence[Dimension] = ALL_DIMENSIONS,
) -> None:
    """Run the dimension load and the three fact loads for ``day``.

    Facts use business keys and do not read dimensions, so the four jobs run concurrently. A failed
    job does not stop the others; its error is raised after all jobs have finished.
    """
    fact_loads = [partial(load.run, sources, warehouse, day) for load in DAILY_LOADS]
    run_concurrently(
        sources.spark,
        [partial(load_dimensions, sources, warehouse, [day], dimensions), *fact_loads],
    )


def _get_latest_loaded_date(warehouse: Warehouse) -> date:
    date_ids = (
        warehouse.fact(BALANCE_LOAD.fact).days() | warehouse.fact(LOAN_LOAD.fact).days()
    )
    return max(
        [
            *get_release_load_days(warehouse.dimensions.latest()),
            *map(from_date_id, date_ids),
        ],
        default=date.min,
    )


def _may_have_extracts(sources: Sources, day: date) -> bool:
    try:
        return bool(sources.deliveries(EXTRACTED_TABLES, day, day))
    except (PySparkException, Py4JJavaError):
        # Loads that need the unreadable table will log and raise this error, and the others can still run.
        return True
