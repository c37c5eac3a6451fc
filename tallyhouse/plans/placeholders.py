"""Placeholder versions for late-arriving dimensions: keys referenced by facts before any extract contains them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.scd2 import VALID_FROM, VALID_UNTIL, valid_until_from_end_date
from tallyhouse.operators.skew import prefilter_by_keys
from tallyhouse.plans import dimensions

# Maps each foreign key column in the fact tables to the dimension it references.
DIMENSION_BY_FOREIGN_KEY = {
    "customer_id": dimensions.CUSTOMER,
    "account_id": dimensions.ACCOUNT,
    "branch_id": dimensions.BRANCH,
    "currency_id": dimensions.CURRENCY,
    "country_id": dimensions.COUNTRY,
    "channel_id": dimensions.PAYMENT_CHANNEL,
    "pmnt_type_id": dimensions.PAYMENT_TYPE,
    "counterprty_bnk_id": dimensions.BANK,
    "loan_officer_id": dimensions.EMPLOYEES,
    "interest_id": dimensions.INTEREST_TYPE,
}


def count_key_references(fact_df: DataFrame) -> DataFrame:
    """Count ``fact_rows`` per ``dimension``, ``member_id`` and ``date_id`` in a single scan."""
    foreign_keys = [
        F.struct(
            F.lit(dimension.name).alias("dimension"), F.col(column).alias("member_id")
        )
        for column, dimension in DIMENSION_BY_FOREIGN_KEY.items()
        if column in fact_df.columns
    ]
    references = fact_df.select("date_id", F.inline(F.array(*foreign_keys))).filter(
        "member_id IS NOT NULL"
    )
    return references.groupBy("dimension", "member_id", "date_id").agg(
        F.count("*").alias("fact_rows")
    )


def get_first_arrival_dates(history: DataFrame, key: str) -> DataFrame:
    """Return each key with the start date of its first version as ``delivered``."""
    return history.groupBy(key).agg(F.min(VALID_FROM).alias("delivered"))


def expire_placeholders(
    placeholders: DataFrame, history: DataFrame, key: str
) -> DataFrame:
    """End-date each placeholder the day before its key's first real version, dropping empty validity ranges."""
    arrival_dates = get_first_arrival_dates(
        prefilter_by_keys(history.select(key, VALID_FROM), placeholders.select(key)),
        key,
    )
    end_dated = placeholders.join(arrival_dates, key, "left").withColumn(
        VALID_UNTIL, valid_until_from_end_date(F.date_sub("delivered", 1))
    )
    return end_dated.filter(F.col(VALID_FROM) <= F.col(VALID_UNTIL)).drop("delivered")
