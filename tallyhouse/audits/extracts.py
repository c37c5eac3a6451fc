"""Data quality checks to run on the source tables before loading them."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.frames import create_local_df, union_all
from tallyhouse.sources import Sources
from tallyhouse.sources.schemas import SOURCE_SCHEMAS

# Child table -> {foreign key column: parent table}. Each child has one column per parent.
FOREIGN_KEYS = {
    "payments": {
        "account_id": "bank_accounts",
        "customer_id": "crm_customers",
        "branch_id": "branches",
        "counterparty_bank_id": "partner_banks",
    },
    "loans": {
        "account_id": "bank_accounts",
        "customer_id": "crm_customers",
        "loan_officer_id": "employees",
    },
    "deposits": {"account_id": "bank_accounts"},
    "bank_accounts": {"customer_id": "crm_customers", "branch_id": "branches"},
}


def summarize_key_changes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and distinct, duplicate, new and dropped keys per table and extract.

    New and dropped keys are relative to the previous extract. Each table's first column is used as its key.
    """
    all_keys = union_all(
        table.select(
            F.lit(name).alias("source_table"),
            F.col(table.columns[0]).alias("key"),
            "extract_date",
        )
        for name, table in tables.items()
    )
    key_window = Window.partitionBy("key", "source_table").orderBy("extract_date")
    key_occurrences = (
        all_keys.groupBy("source_table", "key", "extract_date")
        .agg(F.count("*").alias("copies"))
        .withColumn("last_seen", F.lag("extract_date").over(key_window))
    )
    counts_by_last_seen = key_occurrences.groupBy(
        "source_table", "extract_date", "last_seen"
    ).agg(
        F.sum("copies").alias("rows"),
        F.count("*").alias("keys"),
        F.count_if(F.col("copies") > 1).alias("repeated"),
    )

    date_window = Window.partitionBy("source_table").orderBy(
        F.unix_date("extract_date")
    )
    previous_date = F.max("extract_date").over(
        date_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    extract_counts = (
        counts_by_last_seen.withColumn(
            "kept",
            F.when(F.col("last_seen") == previous_date, F.col("keys")).otherwise(0),
        )
        .groupBy("source_table", "extract_date")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("keys").alias("key_count"),
            F.sum("repeated").alias("repeated_keys"),
            F.sum("kept").alias("kept"),
        )
    )
    return extract_counts.withColumns(
        {
            "new_keys": F.col("key_count") - F.col("kept"),
            "dropped_keys": F.lag("key_count", default=0).over(date_window)
            - F.col("kept"),
        }
    ).drop("kept")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and distinct counts per column, plus empty and padded counts and max length for strings.

    Each column is scanned once. Rows are pre-aggregated by value, so each distinct value is evaluated once.
    """
    columns_by_type = defaultdict(lambda: defaultdict(list))
    for name, table in tables.items():
        for column, data_type in table.dtypes:
            columns_by_type[data_type][name].append(column)
    return union_all(
        _profile_columns_of_type(tables, columns, data_type)
        for data_type, columns in columns_by_type.items()
    )


def _profile_columns_of_type(
    tables: Mapping[str, DataFrame], columns: Mapping[str, list[str]], data_type: str
) -> DataFrame:
    """Profile the columns of one data type across all tables in a single aggregation."""
    unpivoted = union_all(
        tables[name].select(
            F.lit(idx).alias("table_nr"),
            F.posexplode(F.array(*col_names)).alias("position", "value"),
        )
        for idx, (name, col_names) in enumerate(columns.items())
    )
    column_key = ["table_nr", "position"]
    value = F.col("value")
    row_count = F.col("rows")
    count_aggs = {
        "row_count": F.sum(row_count),
        "null_count": F.sum(F.when(value.isNull(), row_count)),
        "distinct_count": F.count(value),
    }
    string_aggs = {
        "empty_count": F.sum(F.when(value == "", row_count)),
        "padded_count": F.sum(
            F.when(value.startswith(" ") | value.endswith(" "), row_count)
        ),
    }
    if data_type == "string":
        count_aggs, nullable_aggs = count_aggs | string_aggs, {
            "max_length": F.max(F.length(value))
        }
    else:
        nullable_aggs = dict.fromkeys(string_aggs, F.lit(None).cast("bigint")) | {
            "max_length": F.lit(None).cast("int")
        }
    metrics = (
        unpivoted.groupBy(value, *column_key)
        .agg(F.count("*").alias("rows"))
        .groupBy(column_key)
        .agg(*(expr.alias(name) for name, expr in (count_aggs | nullable_aggs).items()))
    )

    metadata_rows = [
        (idx, table, *entry)
        for idx, table in enumerate(columns)
        for entry in enumerate(columns[table])
    ]
    schema = "table_nr int, source_table string, position int, column_name string"
    metadata_df = create_local_df(unpivoted.sparkSession, metadata_rows, schema)
    return (
        metadata_df.join(metrics, column_key, "left")
        .fillna(0, list(count_aggs))
        .drop(*column_key)
    )


def count_orphan_references(sources: Sources) -> DataFrame:
    """Count rows, nulls and orphans (values missing from every parent extract) for each of ``FOREIGN_KEYS``.

    Parent and foreign keys are unioned and aggregated together, which avoids a skewed join on hot keys.
    """
    parents = sorted(
        {parent for columns in FOREIGN_KEYS.values() for parent in columns.values()}
    )
    parent_keys = (
        sources[parent].selectExpr(
            "-1 AS child",
            f"{idx} AS parent",
            f"{SOURCE_SCHEMAS[parent].names[0]} AS value",
        )
        for idx, parent in enumerate(parents)
    )
    references = (
        _explode_references(sources[name], idx, FOREIGN_KEYS[name], parents)
        for idx, name in enumerate(FOREIGN_KEYS)
    )

    child = F.col("child")
    value = F.col("value")
    row_count = F.col("rows")
    value_counts = (
        union_all([*parent_keys, *references])
        .groupBy("parent", "value")
        .agg(
            F.array(
                *(F.count_if(child == idx) for idx in range(len(FOREIGN_KEYS)))
            ).alias("rows_by_child"),
            (value.isNotNull() & (F.min(child) >= 0)).alias("is_orphan"),
        )
    )
    counts = (
        value_counts.select("*", F.posexplode("rows_by_child").alias("child", "rows"))
        .filter(row_count > 0)
        .groupBy("child", "parent")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(value.isNull(), row_count)).alias("null_rows"),
            F.sum(F.when(F.col("is_orphan"), row_count)).alias("orphan_rows"),
            F.count_if("is_orphan").alias("orphan_values"),
        )
    )

    metadata_rows = [
        (idx, parents.index(parent), f"{name}.{column}")
        for idx, name in enumerate(FOREIGN_KEYS)
        for column, parent in FOREIGN_KEYS[name].items()
    ]
    metadata_df = create_local_df(
        sources.spark, metadata_rows, "child int, parent int, foreign_key string"
    )
    return (
        metadata_df.join(counts, ["child", "parent"], "left")
        .fillna(0)
        .drop("child", "parent")
    )


def _explode_references(
    table: DataFrame, child_idx: int, references: Mapping[str, str], parents: list[str]
) -> DataFrame:
    """Deduplicate the table and unpivot its foreign key columns into one row per reference."""
    row_key = [
        column
        for column in (table.columns[0], "extract_date")
        if column in table.columns
    ]
    stack_args = ", ".join(
        f"{parents.index(parent)}, {column}" for column, parent in references.items()
    )
    stack_expr = f"stack({len(references)}, {stack_args}) AS (parent, value)"
    return table.dropDuplicates(row_key).selectExpr(f"{child_idx} AS child", stack_expr)
