"""Variants of the standard dimensions that use alternative SCD2 merge strategies."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import codes
from tallyhouse.functions.text import title_case
from tallyhouse.operators.scd2 import EndDatedScd2, Scd2, StableScd2
from tallyhouse.operators.scd2_variants import (
    DeletionAwareScd2,
    IncrementalScd2,
    SurrogateKeyScd2,
    UncheckedKeyScd2,
)
from tallyhouse.plans.dimensions import (
    ACCOUNT,
    ADDRESS,
    ADDRESS_COLUMNS,
    ALL_DIMENSIONS,
    CUSTOMER,
    CUSTOMER_TYPE,
    FROM_EXTRACT_DATE,
    RISK_CATEGORY,
    Dimension,
    customer_summary,
    stage_customers,
    stage_employees,
)
from tallyhouse.sources import Sources


def stage_customer_addresses(customers: DataFrame, *extra_columns: str) -> DataFrame:
    """Stage customer extracts for an address history keyed by ``customer_id``."""
    return customers.selectExpr(
        "customer_id", *ADDRESS_COLUMNS, FROM_EXTRACT_DATE, *extra_columns
    )


def _stage_by_tax_number(sources: Sources) -> DataFrame:
    customers = sources["crm_customers"]
    return customers.selectExpr(
        "cnp_cui", "customer_id", "last_name", "risk_category", FROM_EXTRACT_DATE
    )


def _normalize_top_risk_code(customers: DataFrame) -> DataFrame:
    canonical_code, *aliases = codes.VERY_HIGH_RISK_CODES
    return customers.replace(aliases, canonical_code, "risk_category")


def _stage_aligned_customers(sources: Sources) -> DataFrame:
    return stage_customers(
        sources.using(crm_customers=_normalize_top_risk_code(sources["crm_customers"]))
    )


def _build_aligned_lookup(
    dimension: Dimension,
    code_column: str,
    ids: Mapping[str, int],
    descriptions: Mapping[str, str],
    default: str,
) -> Dimension:
    """Build a lookup keyed by the IDs used in the customer dimension. Unmapped codes share one member."""

    def stage(sources: Sources) -> DataFrame:
        member_code = (
            F.when(F.col(code_column).isin(*ids), F.col(code_column))
            .otherwise("OTHER")
            .alias(code_column)
        )
        return (
            _normalize_top_risk_code(customer_summary(sources))
            .select(member_code, "extract_date")
            .distinct()
            .select(
                codes.decode(F.col(code_column), ids, codes.UNKNOWN_CODE_ID)
                .cast("bigint")
                .alias(f"{code_column}_id"),
                title_case(F.col(code_column)).alias(f"{code_column}_name"),
                codes.decode(F.col(code_column), descriptions, default).alias(
                    f"{code_column}_description"
                ),
                F.expr(FROM_EXTRACT_DATE),
            )
        )

    return replace(dimension, stage=stage)


def _repair_dimension(dimension: Dimension) -> Dimension:
    if dimension is CUSTOMER:
        return replace(dimension, stage=_stage_aligned_customers)
    if dimension is CUSTOMER_TYPE:
        labels = codes.CUSTOMER_TYPE_DESCRIPTIONS
        return _build_aligned_lookup(
            dimension,
            "customer_type",
            codes.CUSTOMER_TYPE_IDS,
            labels,
            codes.OTHER_CUSTOMER_TYPE,
        )
    if dimension is RISK_CATEGORY:
        labels = codes.RISK_CATEGORY_DESCRIPTIONS | {
            "VERY_HIGH": codes.RISK_CATEGORY_DESCRIPTIONS["VERYHIGH"]
        }
        return _build_aligned_lookup(
            dimension,
            "risk_category",
            codes.RISK_CATEGORY_IDS,
            labels,
            codes.OTHER_RISK_CATEGORY,
        )
    if isinstance(dimension.rule, EndDatedScd2):
        return replace(dimension, rule=StableScd2(dimension.rule.key))
    return dimension


REPAIRED_DIMENSIONS = tuple(map(_repair_dimension, ALL_DIMENSIONS))
"""Join-safe standard dimensions: versions never overlap, and customer foreign keys match their lookups."""

STABLE_ACCOUNTS = replace(
    ACCOUNT, name="dim_account_stable", rule=StableScd2(("account_id",))
)
STABLE_EMPLOYEES = Dimension(
    "dim_employees_stable",
    ("employees",),
    lambda sources: stage_employees(sources).drop("employee_address_id"),
    StableScd2(("employee_id",)),
)
KEYED_ADDRESSES = replace(
    ADDRESS,
    name="dim_address_keyed",
    rule=SurrogateKeyScd2(
        ADDRESS.rule.key,
        surrogate="address_key",
        key_order=("source_type", "source_id"),
    ),
)
CUSTOMER_ADDRESSES = Dimension(
    "dim_customer_address",
    ("crm_customers",),
    lambda sources: stage_customer_addresses(sources["crm_customers"]),
    Scd2(("customer_id",)),
)
DELETION_AWARE_ADDRESSES = replace(
    CUSTOMER_ADDRESSES,
    name="dim_customer_address_present",
    rule=DeletionAwareScd2(("customer_id",)),
)
INCREMENTAL_ADDRESSES = Dimension(
    "dim_customer_address_edited",
    ("crm_customers",),
    lambda sources: stage_customer_addresses(sources["crm_customers"], "last_update"),
    IncrementalScd2(("customer_id",), edited_on="last_update"),
)
CUSTOMERS_BY_TAX_NUMBER = Dimension(
    "dim_customer_by_tax_number",
    ("crm_customers",),
    _stage_by_tax_number,
    UncheckedKeyScd2(("cnp_cui",), untracked=("customer_id",)),
)
