"""Entity resolution: group customer records that belong to the same party."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.extracts import get_latest_records
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.skew import lookup_join

_REQUIRED_MATCH_COLUMNS = ("last_name", "city", "street", "street_nr")


def resolve_identities(customers: DataFrame) -> DataFrame:
    """Group customers whose latest records are transitively linked by shared match keys.

    Two records match on tax number, or on name and address after trimming and lowercasing.
    Returns each ``customer_id`` with its ``group_id`` and ``group_size``.
    """
    match_keys = _build_match_keys(get_latest_records(customers, "customer_id"))
    # Link each customer to the smallest id sharing its match key: n edges instead of n^2 for all pairs.
    representatives = (
        match_keys.groupBy("identifier")
        .agg(F.min("customer_id").alias("dst"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    matches = lookup_join(
        match_keys, representatives, ["identifier"], row_id="customer_id", how="inner"
    )
    edges = matches.selectExpr("customer_id AS src", "dst")
    return connected_components(
        customers.select("customer_id").distinct(), "customer_id", edges
    )


def _build_match_keys(customers: DataFrame) -> DataFrame:
    """Build each customer's valid match keys as arrays. The two key types differ in length, so they can't collide."""
    first_name = F.coalesce("first_name", F.lit(""))
    name_and_address = F.array(
        *(F.lower(F.trim(column)) for column in (first_name, *_REQUIRED_MATCH_COLUMNS))
    )
    is_complete = F.expr(
        " AND ".join(f"trim({column}) != ''" for column in _REQUIRED_MATCH_COLUMNS)
    )
    candidates = F.array(
        F.when(F.col("cnp_cui") != "", F.array("cnp_cui")),
        F.when(is_complete, name_and_address),
    )
    return customers.select(
        "customer_id", F.explode(candidates).alias("identifier")
    ).filter("identifier IS NOT NULL")
