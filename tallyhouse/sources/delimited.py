"""Read and write extracts as UTF-8 CSV, with one ``EXTRACT_DATE=<day>`` partition per extract.

Quoting follows RFC 4180. An unquoted empty field is null, while ``""`` is an empty string.
Multiline CSV files are not splittable, so a large extract should be delivered as many files.
"""

from __future__ import annotations

from collections import defaultdict
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructField, StructType

from tallyhouse.errors import MissingColumnError
from tallyhouse.operators.frames import create_empty_df, union_all
from tallyhouse.session import run_concurrently
from tallyhouse.sinks import files
from tallyhouse.sources.schemas import TEXT

MALFORMED_LINE = "malformed_line"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_extract_files(extracts_df: DataFrame, base_path: str) -> None:
    """Write all rows to a new directory at ``base_path``, with upper-case headers to match the core system."""
    uppercase_df = extracts_df.toDF(*(column.upper() for column in extracts_df.columns))
    rebalanced_df = uppercase_df.hint("rebalance", "EXTRACT_DATE")
    rebalanced_df.write.options(**_CSV_OPTIONS).partitionBy("EXTRACT_DATE").csv(
        base_path
    )


def read_extract_files(
    spark: SparkSession, base_path: str, schema: StructType
) -> DataFrame:
    """Read all extracts with ``schema``, matching columns by name regardless of case or order.

    Extra columns are ignored and a missing column raises :class:`MissingColumnError`. Malformed
    records are retained, with their raw text in an additional ``MALFORMED_LINE`` column.
    """
    if not files.exists(spark, base_path):
        raise FileNotFoundError(base_path)
    extract_paths = [
        f"{base_path}/{name}" for name in files.list_names(spark, base_path)
    ]
    headers = run_concurrently(
        spark, (partial(_read_header, spark, path) for path in extract_paths)
    )

    paths_by_header = defaultdict(list)
    for path, header in zip(extract_paths, headers, strict=True):
        if missing := [
            name for name in schema.names if name not in (*header, "extract_date")
        ]:
            raise MissingColumnError(path, missing)
        paths_by_header[header].append(path)

    result_schema = StructType([*schema, StructField(MALFORMED_LINE, TEXT)])
    dfs = [
        _read_csv_files(spark, base_path, paths, header, result_schema)
        for header, paths in paths_by_header.items()
    ]
    return union_all([create_empty_df(spark, result_schema), *dfs])


def _create_csv_reader(spark: SparkSession) -> DataFrameReader:
    # Spark reads "" as null unless nullValue is set to a different string.
    return spark.read.options(**_CSV_OPTIONS, multiLine=True, nullValue=uuid4().hex)


def _read_header(spark: SparkSession, extract: str) -> tuple[str, ...]:
    return tuple(
        column.lower() for column in _create_csv_reader(spark).csv(extract).columns
    )


def _read_csv_files(
    spark: SparkSession,
    base_path: str,
    extract_paths: list[str],
    header: tuple[str, ...],
    schema: StructType,
) -> DataFrame:
    columns = dict.fromkeys([*header, MALFORMED_LINE, "extract_date"])
    read_schema = StructType(
        [
            schema[name] if name in schema.names else StructField(name, TEXT)
            for name in columns
        ]
    )
    # With enforceSchema=False, Spark validates every file's header, not just the one _read_header sampled.
    reader = _create_csv_reader(spark).options(
        basePath=base_path,
        enforceSchema=False,
        columnNameOfCorruptRecord=MALFORMED_LINE,
    )
    return reader.schema(read_schema).csv(extract_paths).select(*schema.names)
