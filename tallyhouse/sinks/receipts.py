"""Track the source extracts of each fact partition, so that a rerun can detect extracts that were since purged."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import SparkSession

from tallyhouse.sinks import files

ExtractsUsed = Mapping[date, Mapping[str, date]]
"""Maps each fact partition date to the extract date used from each source table."""


@dataclass(frozen=True)
class LoadReceiptStore:
    """Stores one small JSON receipt per load, named after the date range it covers."""

    spark: SparkSession
    folder: str

    def record(self, extracts_used: ExtractsUsed) -> None:
        """Record the extracts that a load uses."""
        receipt = {
            str(day): extracts for day, extracts in extracts_used.items() if extracts
        }
        if receipt:
            file_name = f"{min(receipt)}_{max(receipt)}_{uuid4().hex}.json"
            files.create_whole(
                self.spark, self.folder, file_name, json.dumps(receipt, default=str)
            )

    def missing_from(self, available_extracts: ExtractsUsed) -> dict[date, list[str]]:
        """Return, for each given day, the tables whose extract is missing or older than one a previous load used."""
        missing_tables = defaultdict(set)
        for file_name in files.list_names(self.spark, self.folder):
            first_day, last_day, _ = file_name.split("_")
            if covered_days := [
                day for day in available_extracts if first_day <= str(day) <= last_day
            ]:
                receipt = json.loads(
                    files.read_text(self.spark, f"{self.folder}/{file_name}")
                )
                for day in covered_days:
                    for table, extract_date in receipt.get(str(day), {}).items():
                        if available_extracts[day].get(
                            table, date.min
                        ) < date.fromisoformat(extract_date):
                            missing_tables[day].add(table)
        return {day: sorted(tables) for day, tables in missing_tables.items()}
