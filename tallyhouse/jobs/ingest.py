"""Ingest customer extracts from delimited text files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import is_unreadable_date, parse_date
from tallyhouse.sinks import Warehouse
from tallyhouse.sinks.releases import Draft, Release
from tallyhouse.sinks.run_log import SUCCESS, LogEntry
from tallyhouse.sources.delimited import MALFORMED_LINE, read_extract_files
from tallyhouse.sources.schemas import SOURCE_SCHEMAS

PROCESS_NAME = "customer_file_ingest"
LANDED = "landed_customers"
REJECTED = "rejected_customers"


def parse_customers(raw_df: DataFrame) -> DataFrame:
    """Deduplicate the raw rows, parse ``kyc_date`` and add a rejection ``reason`` (null for valid rows).

    ``rejected_text`` holds the raw text that failed to parse.
    """
    kyc_date = F.col("kyc_date")
    reason = (
        F.when(F.col(MALFORMED_LINE).isNotNull(), "MALFORMED_LINE")
        .when(F.col("customer_id").isNull(), "NO_CUSTOMER_ID")
        .when(is_unreadable_date(kyc_date), "BAD_KYC_DATE")
    )
    rejected_text = F.coalesce(
        MALFORMED_LINE, F.when(F.col("reason") == "BAD_KYC_DATE", kyc_date)
    )
    return (
        raw_df.distinct()
        .withColumn("reason", reason)
        .withColumns({"rejected_text": rejected_text, "kyc_date": parse_date(kyc_date)})
        .drop(MALFORMED_LINE)
    )


def ingest_customers(source_dir: str, warehouse: Warehouse) -> Release:
    """Publish the parsed rows as the ``LANDED`` and ``REJECTED`` tables, replacing earlier versions."""
    with warehouse.run_log.recording_failure(PROCESS_NAME), Draft(
        warehouse.store(PROCESS_NAME).latest()
    ) as draft:
        raw_df = read_extract_files(
            warehouse.spark, source_dir, SOURCE_SCHEMAS["crm_customers"]
        )
        landed_count, rejected_count = draft.write_split(
            parse_customers(raw_df), LANDED, REJECTED, ["rejected_text"]
        )
        release = draft.publish()
        warehouse.run_log.record(
            LogEntry(PROCESS_NAME, SUCCESS, landed_count, "Landed customer rows"),
            LogEntry(PROCESS_NAME, SUCCESS, rejected_count, "Rejected customer rows"),
        )
    return release
