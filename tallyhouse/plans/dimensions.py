"""Warehouse dimension definitions, with their staging transformations and merge strategies."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import codes
from tallyhouse.functions.dates import is_unreadable_date, parse_date
from tallyhouse.functions.text import title_case
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.scd2 import (
    VALID_UNTIL,
    EndDatedScd2,
    LoadDays,
    MergeStrategy,
    Scd2,
    valid_until_from_end_date,
)
from tallyhouse.plans.calendar import build_calendar
from tallyhouse.sources import Sources

FROM_EXTRACT_DATE = "extract_date AS valid_from"
ADDRESS_COLUMNS = (
    "country_id",
    "region",
    "city",
    "street",
    "street_nr",
    "coalesce(apt, 0) AS apt",
)


@dataclass(frozen=True)
class Dimension:
    """A table in the dimension load. ``stage`` builds its rows from the source tables listed in ``reads``.

    If several tables stage from the same ``summary`` of the extracts, it is computed only once per load.
    """

    name: str
    reads: tuple[str, ...]
    stage: Callable[[Sources], DataFrame]
    rule: MergeStrategy
    summary: Callable[[Sources], DataFrame] | None = None

    def history(self, sources: Sources, load_days: LoadDays = LoadDays()) -> DataFrame:
        """Build the full history from every extract in ``sources``, without writing it."""
        return self.rule.merge(None, self.stage(sources), load_days)


class FullRefresh:
    """Merge strategy for a table without history: each load overwrites it."""

    def merge(
        self, existing: DataFrame | None, staged: DataFrame, load_days: LoadDays
    ) -> DataFrame:
        return staged

    def is_settled(self) -> Column:
        return F.lit(False)


class AppendOnly(FullRefresh):
    """Merge strategy that appends each load's rows to the table."""

    def is_settled(self) -> Column:
        return F.lit(True)


def code_list(reference_codes: DataFrame, name: str) -> DataFrame:
    """Filter the ``reference_codes`` table to the named code list."""
    return reference_codes.filter(F.col("code_list") == name)


def code_rank(code_column: str, *partition_columns: str) -> Column:
    """Rank distinct codes from 1 in byte order, nulls last. Intended for code lists, not large tables."""
    window = Window.partitionBy(*partition_columns).orderBy(
        F.col(code_column).asc_nulls_last()
    )
    return F.row_number().over(window).cast("bigint")


def stage_addresses(sources: Sources) -> DataFrame:
    """Stage customer, branch and employee addresses. IDs are unique only within a source type."""
    address_sources = (
        ("CUST", "crm_customers", "customer_id"),
        ("BRANCH", "branches", "branch_id"),
        ("EMP", "employees", "employee_id"),
    )
    return union_all(
        sources[table].selectExpr(
            f"{key} AS source_id",
            f"'{source_type}' AS source_type",
            *ADDRESS_COLUMNS,
            FROM_EXTRACT_DATE,
        )
        for source_type, table, key in address_sources
    )


def customer_attributes() -> list[Column]:
    """Return the customer dimension's attribute columns. Unparseable dates become null."""
    return [
        F.col("first_name").alias("name"),
        F.col("last_name").alias("surname"),
        F.col("cnp_cui"),
        codes.customer_type_id(F.col("customer_type")).alias("customer_type_id"),
        codes.risk_category_id(F.col("risk_category")).alias("risk_category_id"),
        parse_date(F.col("kyc_date")).alias("last_kyc_date"),
        F.col("customer_id").alias("address_id"),
        F.col("country_id").alias("nationality_id"),
        F.col("relationship_manager_id"),
    ]


def stage_customers(sources: Sources) -> DataFrame:
    """Stage customers with their type and risk codes mapped to IDs and their KYC date parsed."""
    return sources["crm_customers"].select(
        "customer_id", *customer_attributes(), F.expr(FROM_EXTRACT_DATE)
    )


def customer_summary(sources: Sources) -> DataFrame:
    """Return each extract's distinct code combinations and unparseable KYC dates in one column-pruned scan."""
    invalid_kyc = F.when(
        is_unreadable_date(F.col("kyc_date")), F.struct("customer_id", "kyc_date")
    ).alias("unreadable")
    return (
        sources["crm_customers"]
        .select("customer_type", "risk_category", invalid_kyc, "extract_date")
        .distinct()
    )


def unreadable_kyc_dates(sources: Sources) -> DataFrame:
    """Return the customer rows whose KYC date is present but cannot be parsed."""
    return (
        customer_summary(sources)
        .filter("unreadable IS NOT NULL")
        .select("unreadable.*", "extract_date")
        .distinct()
    )


def _stage_codes_in_use(
    sources: Sources, code_column: str, descriptions: Mapping[str, str], default: str
) -> DataFrame:
    """Stage a lookup of each extract's distinct codes. IDs are ranks, so a new code can shift them."""
    distinct_codes = (
        customer_summary(sources).select(code_column, "extract_date").distinct()
    )
    return distinct_codes.select(
        code_rank(code_column, "extract_date").alias(f"{code_column}_id"),
        title_case(F.col(code_column)).alias(f"{code_column}_name"),
        codes.decode(F.col(code_column), descriptions, default).alias(
            f"{code_column}_description"
        ),
        F.expr(FROM_EXTRACT_DATE),
    )


def stage_customer_types(sources: Sources) -> DataFrame:
    """Stage the distinct customer types in each extract."""
    descriptions = codes.CUSTOMER_TYPE_DESCRIPTIONS
    default = codes.OTHER_CUSTOMER_TYPE
    return _stage_codes_in_use(sources, "customer_type", descriptions, default)


def stage_risk_categories(sources: Sources) -> DataFrame:
    """Stage the distinct risk categories in each extract."""
    descriptions = codes.RISK_CATEGORY_DESCRIPTIONS
    default = codes.OTHER_RISK_CATEGORY
    return _stage_codes_in_use(sources, "risk_category", descriptions, default)


def stage_employees(sources: Sources) -> DataFrame:
    """Stage employees, valid until termination. The address ID is the employee ID, so no join is needed."""
    employees = sources["employees"].withColumn(
        VALID_UNTIL, valid_until_from_end_date("termination_date")
    )
    return employees.selectExpr(
        "employee_id",
        "first_name AS employee_name",
        "last_name AS employee_surname",
        "phone_number AS employee_phone",
        "email AS employee_email",
        "department_id AS employee_dep_id",
        "employee_id AS employee_address_id",
        FROM_EXTRACT_DATE,
        VALID_UNTIL,
    )


def _expire_if_inactive(extracts: DataFrame, is_inactive: Column) -> DataFrame:
    return extracts.withColumn(
        VALID_UNTIL,
        valid_until_from_end_date(F.when(is_inactive, F.col("extract_date"))),
    )


def stage_branches(sources: Sources) -> DataFrame:
    """Stage branches. An inactive branch is valid only on its extract date."""
    return _expire_if_inactive(
        sources["branches"], F.col("status") == "INACTIVE"
    ).selectExpr(
        "branch_id",
        "branch_name",
        "branch_id AS address_id",
        "manager_id",
        FROM_EXTRACT_DATE,
        VALID_UNTIL,
    )


def stage_departments(sources: Sources) -> DataFrame:
    """Stage departments. An inactive department is valid only on its extract date."""
    return _expire_if_inactive(
        sources["bank_departments"], F.col("active") == "N"
    ).selectExpr(
        "department_id AS dep_id",
        "department_name AS dep_name",
        "department_desc AS dep_desc",
        FROM_EXTRACT_DATE,
        VALID_UNTIL,
    )


def stage_accounts(sources: Sources) -> DataFrame:
    """Stage accounts, valid until their closing date. Balances belong in the fact table."""
    accounts = sources["bank_accounts"].withColumn(
        VALID_UNTIL, valid_until_from_end_date("closing_date")
    )
    return accounts.selectExpr(
        "account_id",
        "iban AS account_iban",
        "opening_date",
        "closing_date",
        "currency_id",
        FROM_EXTRACT_DATE,
        VALID_UNTIL,
    )


def stage_banks(sources: Sources) -> DataFrame:
    """Stage partner banks."""
    banks = sources["partner_banks"]
    return banks.selectExpr(
        "bank_id", "bank_name", "swift_code", "country_id", FROM_EXTRACT_DATE
    )


def _build_code_list_dimension(
    name: str, list_name: str, key: str, *untracked: str, **attributes: str
) -> Dimension:
    """Build the dimension for one code list; ``attributes`` maps its columns to source expressions."""
    columns = [
        f"{expression} AS {column}"
        for column, expression in {key: "code_id", **attributes}.items()
    ]

    def stage(sources: Sources) -> DataFrame:
        return code_list(sources["reference_codes"], list_name).selectExpr(
            *columns, FROM_EXTRACT_DATE
        )

    return Dimension(name, ("reference_codes",), stage, Scd2((key,), untracked))


DATE = Dimension(
    "dim_date", (), lambda sources: build_calendar(sources.spark), FullRefresh()
)
ADDRESS = Dimension(
    "dim_address",
    ("crm_customers", "branches", "employees"),
    stage_addresses,
    Scd2(("source_id", "source_type")),
)
CUSTOMER = Dimension(
    "dim_customer",
    ("crm_customers",),
    stage_customers,
    Scd2(("customer_id",), untracked=("address_id",)),
)
CUSTOMER_TYPE = Dimension(
    "dim_customer_type",
    ("crm_customers",),
    stage_customer_types,
    Scd2(("customer_type_id",), has_copies=False),
    customer_summary,
)
RISK_CATEGORY = Dimension(
    "dim_risk_category",
    ("crm_customers",),
    stage_risk_categories,
    Scd2(("risk_category_id",), has_copies=False),
    customer_summary,
)
ACCOUNT = Dimension(
    "dim_account", ("bank_accounts",), stage_accounts, EndDatedScd2(("account_id",))
)
EMPLOYEES = Dimension(
    "dim_employees", ("employees",), stage_employees, EndDatedScd2(("employee_id",))
)
BRANCH = Dimension(
    "dim_branch", ("branches",), stage_branches, EndDatedScd2(("branch_id",))
)
DEPARTMENTS = Dimension(
    "dim_departments",
    ("bank_departments",),
    stage_departments,
    EndDatedScd2(("dep_id",)),
)
BANK = Dimension("dim_bank", ("partner_banks",), stage_banks, Scd2(("bank_id",)))
COUNTRY = _build_code_list_dimension(
    "dim_country", "COUNTRY", "country_id", country_name="code_name"
)
PAYMENT_CHANNEL = _build_code_list_dimension(
    "dim_pmnt_channel",
    "CHANNEL",
    "channel_id",
    channel_name="code_name",
    channel_description="code_description",
)
PAYMENT_TYPE = _build_code_list_dimension(
    "dim_pmnt_type",
    "PAYMENT_TYPE",
    "pmnt_type_id",
    pmnt_type_name="code_name",
    pmnt_type_description="code_description",
)
# No source provides the interest rate yet, so the column is null and excluded from change tracking.
INTEREST_TYPE = _build_code_list_dimension(
    "dim_interest_type",
    "INTEREST_TYPE",
    "intrst_type_id",
    "intrst_percent",
    intrst_type_code="code_value",
    intrst_percent="CAST(NULL AS decimal(9,4))",
    intrst_period="code_description",
)
CURRENCY = _build_code_list_dimension(
    "dim_currency",
    "CURRENCY",
    "currency_id",
    currency_code="code_value",
    currency_name="code_name",
)
UNREADABLE_KYC_DATES = Dimension(
    "unreadable_kyc_dates",
    ("crm_customers",),
    unreadable_kyc_dates,
    AppendOnly(),
    customer_summary,
)

HISTORY_DIMENSIONS = (
    ADDRESS,
    CUSTOMER,
    ACCOUNT,
    CUSTOMER_TYPE,
    RISK_CATEGORY,
    EMPLOYEES,
    BRANCH,
    DEPARTMENTS,
    BANK,
    COUNTRY,
    PAYMENT_CHANNEL,
    PAYMENT_TYPE,
    INTEREST_TYPE,
    CURRENCY,
)
"""The fourteen SCD2 dimensions, ordered so that the large ones start loading first."""

ALL_DIMENSIONS = (*HISTORY_DIMENSIONS, DATE, UNREADABLE_KYC_DATES)
"""All tables published by the dimension load."""
