"""Account lifecycle and status predicates over the columns of ``bank_accounts``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_open_on(day: Column) -> Column:
    """Return whether the account is open on ``day``, including its opening and closing dates. Never null."""
    opened = F.col("opening_date").isNotNull() & (F.col("opening_date") <= day)
    not_closed = F.col("closing_date").isNull() | (F.col("closing_date") >= day)
    return opened & not_closed


def has_category(account_types: DataFrame, *categories: str) -> Column:
    """Return whether the account type is known and belongs to one of ``categories``. Never null."""
    return (
        F.col("account_type_id")
        .isin(_get_type_ids_in_categories(account_types, *categories))
        .eqNullSafe(True)
    )


def is_overdrawn(account_types: DataFrame) -> Column:
    """Return whether the account is a non-loan account with a negative balance and no closing date.

    An unknown type counts as non-loan. A null type is excluded if any loan type exists. This matches
    ``NOT IN`` semantics while avoiding the nested loop join Spark would use for it.
    """
    is_open_and_negative = F.col("closing_date").isNull() & (
        F.col("current_balance") < 0
    )
    might_be_loan = (
        F.col("account_type_id").isNull()
        & _get_type_ids_in_categories(account_types, "LOAN").exists()
    )
    return is_open_and_negative & ~has_category(account_types, "LOAN") & ~might_be_loan


def _get_type_ids_in_categories(
    account_types: DataFrame, *categories: str
) -> DataFrame:
    return account_types.filter(F.col("type_category").isin(*categories)).select(
        "account_type_id"
    )
