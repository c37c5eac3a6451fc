"""Reports on completed payments with a transaction date. Inputs are raw source rows and may contain duplicates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.codes import risk_category_id
from tallyhouse.functions.dates import date_key, to_month_key
from tallyhouse.functions.money import MONEY_TOTAL, coalesce_zero, safe_divide, total
from tallyhouse.operators.as_of import join_as_of, build_versions
from tallyhouse.operators.extracts import get_latest_records
from tallyhouse.operators.gaps import fill_missing_days
from tallyhouse.operators.ordering import with_running_totals_and_lags
from tallyhouse.plans.calendar import CALENDAR_END, CALENDAR_START
from tallyhouse.plans.dimensions import code_list
from tallyhouse.plans.facts import is_booked, get_booked_payments

_CUBE_DIMENSIONS = ("month_id", "channel_id", "pmnt_type_id")


def join_as_of_transaction_date(
    booked_payments: DataFrame, **versions_by_key: DataFrame
) -> DataFrame:
    """Join each payment to the dimension versions valid on its ``transaction_date``. Keyword names are the join keys."""
    enriched_payments = booked_payments
    for join_key, versions in versions_by_key.items():
        enriched_payments = join_as_of(
            enriched_payments,
            versions,
            join_key,
            "transaction_date",
            row_id="payment_id",
            sample_from=booked_payments,
        )
    return enriched_payments


def build_bank_versions(banks: DataFrame) -> DataFrame:
    """Build the version history of each partner bank's name and country, keyed by ``counterparty_bank_id``."""
    counterparty_banks = banks.withColumnsRenamed(
        {"bank_id": "counterparty_bank_id", "country_id": "bank_country_id"}
    )
    return build_versions(
        counterparty_banks, "counterparty_bank_id", "bank_name", "bank_country_id"
    )


def point_in_time(
    payments: DataFrame, customers: DataFrame, accounts: DataFrame, banks: DataFrame
) -> DataFrame:
    """Enrich each payment with customer, account and bank attributes as of its transaction date."""
    risk_id = risk_category_id(F.col("risk_category")).alias("risk_category_id")
    return join_as_of_transaction_date(
        get_booked_payments(payments),
        account_id=build_versions(accounts, "account_id", "currency_id"),
        customer_id=build_versions(
            customers, "customer_id", risk_id, F.col("city").alias("customer_city")
        ),
        counterparty_bank_id=build_bank_versions(banks),
    ).select(
        "payment_id",
        date_key("transaction_date").alias("date_id"),
        "amount",
        "risk_category_id",
        "customer_city",
        "currency_id",
        "bank_name",
        "bank_country_id",
    )


def monthly_corridor_flows(
    payments: DataFrame,
    customers: DataFrame,
    banks: DataFrame,
    reference_codes: DataFrame,
) -> DataFrame:
    """Aggregate monthly payments by payer country and counterparty bank country, both as of the transaction date."""
    payments_with_countries = join_as_of_transaction_date(
        get_booked_payments(payments),
        customer_id=build_versions(
            customers, "customer_id", F.col("country_id").alias("from_country_id")
        ),
        counterparty_bank_id=build_bank_versions(banks),
    )
    flows = payments_with_countries.groupBy(
        to_month_key("transaction_date").alias("month_id"),
        "from_country_id",
        F.col("bank_country_id").alias("to_country_id"),
    ).agg(F.count("*").alias("payment_count"), total("amount").alias("amount"))

    countries = get_latest_records(code_list(reference_codes, "COUNTRY"), "code_id")
    country_names = countries.selectExpr(
        "code_id AS to_country_id", "code_name AS to_country_name"
    )
    return flows.join(country_names, "to_country_id", "left").select(
        "month_id",
        "from_country_id",
        "to_country_id",
        "to_country_name",
        (F.col("from_country_id") != F.col("to_country_id")).alias("cross_border"),
        "payment_count",
        "amount",
    )


def cube(payments: DataFrame) -> DataFrame:
    """Build the payment cube from raw source rows. See :func:`build_payment_cube`."""
    dimensions = {
        "month_id": to_month_key("transaction_date"),
        "pmnt_type_id": F.col("payment_type_id"),
    }
    return build_payment_cube(get_booked_payments(payments).withColumns(dimensions))


def build_payment_cube(distinct_payments: DataFrame) -> DataFrame:
    """Aggregate payment totals and exact distinct customers over every grouping set of month, channel and type.

    ``total_level`` is the grouping ID, with one bit per rolled-up column, and distinguishes subtotals
    from null IDs. A distinct count inside the cube would shuffle each customer's rows eight times.
    Instead, each customer is counted in exactly one cell of every group they belong to, so the cube
    only sums a small number of pre-aggregated cells.
    """
    customer_totals = distinct_payments.groupBy(*_CUBE_DIMENSIONS, "customer_id").agg(
        F.count("*").alias("payments"),
        F.sum("amount").alias("amount"),
        F.sum("commission").alias("commission"),
    )
    first_row_flags = {
        f"customers_{level}": is_first
        for level, is_first in sorted(_first_customer_row_flags().items())
    }
    base_cells = (
        customer_totals.withColumns(first_row_flags)
        .groupBy(*_CUBE_DIMENSIONS)
        .agg(
            *(
                F.sum(measure).alias(measure)
                for measure in ("payments", "amount", "commission")
            ),
            *(
                F.count_if(F.col(flag) & F.col("customer_id").isNotNull()).alias(flag)
                for flag in first_row_flags
            ),
        )
    )
    cube_totals = base_cells.cube(*_CUBE_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("total_level"),
        F.sum("payments").alias("payment_count"),
        F.array(*map(F.sum, first_row_flags)).alias("customers_by_level"),
        total("amount").alias("amount"),
        total("commission").alias("commission"),
    )
    customer_count = F.col("customers_by_level")[F.col("total_level")].alias(
        "customer_count"
    )
    return cube_totals.select(
        "total_level",
        *_CUBE_DIMENSIONS,
        "payment_count",
        customer_count,
        "amount",
        "commission",
    )


def _first_customer_row_flags() -> dict[int, Column]:
    """Map each ``total_level`` to a flag marking a customer's first row in each group at that level.

    Every subset of the three dimensions is a prefix of one of their rotations, so three sorts cover all levels.
    """
    flags_by_level = {0: F.lit(True)}
    for rotation in range(3):
        sort_indices = [rotation, (rotation + 1) % 3]
        customer_window = Window.partitionBy("customer_id").orderBy(
            *(_CUBE_DIMENSIONS[index] for index in sort_indices)
        )
        level = 0b111
        is_first = F.row_number().over(customer_window) == 1
        flags_by_level[level] = is_first
        for index in sort_indices:
            dimension = F.col(_CUBE_DIMENSIONS[index])
            level = level - (0b100 >> index)
            is_first = is_first | ~dimension.eqNullSafe(
                F.lag(dimension).over(customer_window)
            )
            flags_by_level[level] = is_first
    return flags_by_level


def branch_daily_totals(
    payments: DataFrame,
    start_date: date = CALENDAR_START,
    end_date: date = CALENDAR_END,
) -> DataFrame:
    """Compute daily, rolling seven-day and month-to-date payment totals per branch, zero-filling missing days.

    Payments outside the date range are ignored so that a mistyped year cannot generate decades of rows.
    """
    in_scope = F.col("branch_id").isNotNull() & F.col("transaction_date").between(
        start_date, end_date
    )
    filtered_payments = payments.filter(is_booked() & in_scope)
    daily_totals = (
        get_booked_payments(filtered_payments)
        .groupBy("branch_id", "transaction_date")
        .agg(F.count("*").alias("payment_count"), total("amount").alias("amount"))
    )
    filled_totals = fill_missing_days(
        daily_totals, "branch_id", "transaction_date", span=filtered_payments
    ).fillna(0)

    seven_day_window = (
        Window.partitionBy("branch_id")
        .orderBy("transaction_date")
        .rowsBetween(-6, Window.currentRow)
    )
    month_to_date_window = Window.partitionBy(
        "branch_id", to_month_key("transaction_date")
    ).orderBy("transaction_date")
    return filled_totals.select(
        "branch_id",
        date_key("transaction_date").alias("date_id"),
        "payment_count",
        "amount",
        F.sum("amount").over(seven_day_window).cast(MONEY_TOTAL).alias("amount_7_days"),
        F.sum("amount")
        .over(month_to_date_window)
        .cast(MONEY_TOTAL)
        .alias("amount_month_to_date"),
    )


def statement_lines(payments: DataFrame) -> DataFrame:
    """Number each account's payments chronologically and add running totals of amount and commission."""
    order_columns = ["transaction_date", "posted_at", "payment_id"]
    payments_with_account = payments.filter(
        is_booked() & F.col("account_id").isNotNull()
    )
    booked_payments = payments_with_account.select(
        "account_id", *order_columns, "amount", "commission"
    )
    totals = {
        "line_nr": F.lit(1),
        "running_amount": coalesce_zero("amount"),
        "running_commission": coalesce_zero("commission"),
    }
    lines = with_running_totals_and_lags(
        booked_payments,
        ["account_id"],
        order_columns,
        totals=totals,
        previous={"previous_date": "transaction_date"},
    )
    return lines.select(
        "payment_id",
        "account_id",
        "line_nr",
        F.col("running_amount").cast(MONEY_TOTAL),
        F.col("running_commission").cast(MONEY_TOTAL),
        F.datediff("transaction_date", "previous_date").alias("days_since_previous"),
    )


def top_commission_payers(payments: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` customers by commission per branch and month, with their share of the total."""
    group_keys = ["branch_id", "month_id"]
    customer_totals = (
        get_booked_payments(payments.dropna(subset=["branch_id", "customer_id"]))
        .withColumn("month_id", to_month_key("transaction_date"))
        .groupBy(*group_keys, "customer_id")
        .agg(
            F.count("*").alias("payment_count"), total("commission").alias("commission")
        )
    )
    # Spark applies the rank limit before the shuffle. A sum over the same window would prevent
    # that and send all of a branch's customers to one task, so totals are aggregated separately.
    rank_window = Window.partitionBy(group_keys).orderBy(
        F.desc("commission"), "customer_id"
    )
    top_customers = customer_totals.withColumn(
        "rank_nr", F.row_number().over(rank_window)
    ).filter(F.col("rank_nr") <= top_n)
    group_totals = customer_totals.groupBy(group_keys).agg(
        F.sum("commission").alias("group_commission")
    )
    return top_customers.join(group_totals, group_keys).select(
        *group_keys,
        "rank_nr",
        "customer_id",
        "payment_count",
        "commission",
        safe_divide(F.col("commission"), F.col("group_commission")).alias(
            "commission_share"
        ),
    )
