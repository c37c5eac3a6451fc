"""Data quality checks for SCD2 dimension histories and their join keys."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import codes
from tallyhouse.operators.extracts import get_latest_records, deduplicate_extracts
from tallyhouse.operators.scd2 import (
    VALID_FROM,
    VALID_UNTIL,
    Scd2,
    detect_changes,
    is_open,
)
from tallyhouse.plans.dimensions import code_rank


def preview_dimension_changes(staged: DataFrame, scd: Scd2, day: date) -> DataFrame:
    """Preview the changes from loading ``day`` by comparing against each key's latest earlier staged row."""
    prior_rows = staged.filter(F.col(VALID_FROM) < day).withColumnRenamed(
        VALID_FROM, "extract_date"
    )
    return detect_changes(
        get_latest_records(prior_rows, *scd.key),
        staged.filter(F.col(VALID_FROM) == day),
        scd,
    )


def find_interval_violations(history: DataFrame, scd: Scd2) -> DataFrame:
    """Return keys whose versions break point-in-time joins, with a count per violation type.

    A version is inverted if it ends before it starts, overlapping if it shares a day with an earlier
    version, and repeated if it matches the previous version in every tracked column.
    """
    version_window = Window.partitionBy(*scd.key).orderBy(VALID_FROM)
    preceding_window = version_window.rowsBetween(Window.unboundedPreceding, -1)
    tracked_values = F.struct(*scd.tracked(history))
    is_inverted = F.col(VALID_UNTIL) < F.col(VALID_FROM)
    max_prior_end = F.max(F.when(~is_inverted, F.col(VALID_UNTIL))).over(
        preceding_window
    )
    violations = {
        "inverted_count": is_inverted,
        "overlapping_count": ~is_inverted & (F.col(VALID_FROM) <= max_prior_end),
        "repeated_count": tracked_values == F.lag(tracked_values).over(version_window),
    }
    return (
        history.withColumns(violations)
        .groupBy(*scd.key)
        .agg(
            F.count("*").alias("version_count"),
            F.count_if(is_open()).alias("open_count"),
            *(F.count_if(violation).alias(violation) for violation in violations),
        )
        .filter(F.greatest(*violations) > 0)
    )


def compute_column_churn(history: DataFrame, scd: Scd2) -> DataFrame:
    """Count the new versions in which each tracked column changed, per load date.

    ``sole_cause_count`` counts versions where no other column changed, and ``cosmetic_count`` those where
    text changed only in case or leading/trailing spaces. They show how many versions untracking or
    normalizing a column would save.
    """
    tracked_cols = scd.tracked(history)
    dtypes = dict(history.dtypes)
    version_window = Window.partitionBy(*scd.key).orderBy(VALID_FROM)
    updates = history.withColumn(
        "before", F.lag(F.struct(*tracked_cols)).over(version_window)
    ).filter("before IS NOT NULL")

    def build_change_struct(column: str) -> Column:
        old, new = F.col("before")[column], F.col(column)
        is_cosmetic = (
            F.lower(F.trim(old)) == F.lower(F.trim(new))
            if dtypes[column] == "string"
            else F.lit(False)
        )
        return F.when(
            ~new.eqNullSafe(old),
            F.struct(F.lit(column).alias("column_name"), is_cosmetic.alias("cosmetic")),
        )

    return (
        updates.withColumn(
            "changes", F.array_compact(F.array(*map(build_change_struct, tracked_cols)))
        )
        .select(
            VALID_FROM, F.inline("changes"), (F.size("changes") == 1).alias("alone")
        )
        .groupBy(VALID_FROM, "column_name")
        .agg(
            F.count("*").alias("version_count"),
            F.count_if("alone").alias("sole_cause_count"),
            F.count_if("cosmetic").alias("cosmetic_count"),
        )
    )


def find_code_id_mismatches(customers: DataFrame) -> DataFrame:
    """Return the label that customers get from the lookup join, per extract and code in use.

    Customer rows use fixed ids, while the lookups assign ids by ranking the codes in use. The join can
    therefore match the correct row (RIGHT), a different row (WRONG) or nothing (NO_ROW).
    """

    def build_code_struct(column: str, fixed_id: Column) -> Column:
        return F.struct(
            F.lit(column).alias("code_column"),
            F.col(column).alias("code"),
            fixed_id.cast("bigint").alias("fixed_id"),
        )

    code_structs = F.array(
        build_code_struct(
            "customer_type", codes.customer_type_id(F.col("customer_type"))
        ),
        build_code_struct(
            "risk_category", codes.risk_category_id(F.col("risk_category"))
        ),
    )
    partition_cols = ["extract_date", "code_column"]
    ranked_codes = (
        deduplicate_extracts(customers, "customer_id")
        .select("extract_date", F.inline(code_structs))
        .groupBy(*partition_cols, "code", "fixed_id")
        .agg(F.count("*").alias("customer_count"))
        .withColumn("ranked_id", code_rank("code", *partition_cols))
    )

    fixed_id = F.col("fixed_id")
    ranked_id = F.col("ranked_id")
    window = Window.partitionBy(partition_cols)
    max_id = max(*codes.CUSTOMER_TYPE_IDS.values(), *codes.RISK_CATEGORY_IDS.values())
    code_by_id = F.array(
        *(
            F.max(F.when(ranked_id == idx, F.col("code"))).over(window)
            for idx in range(max_id + 1)
        )
    )
    outcome = (
        F.when(~fixed_id.between(1, F.max(ranked_id).over(window)), "NO_ROW")
        .when(fixed_id == ranked_id, "RIGHT")
        .otherwise("WRONG")
    )
    return ranked_codes.select(
        *partition_cols, "code", "customer_count", ranked_id, fixed_id
    ).withColumns({"joined_code": code_by_id[fixed_id], "outcome": outcome})
