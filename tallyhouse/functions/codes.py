"""Mappings from customer type and risk category codes to IDs and lookup descriptions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ID stored on the customer record for each code. Unmapped and null codes get UNKNOWN_CODE_ID.
CUSTOMER_TYPE_IDS = {"INDIVIDUAL": 1, "SME": 2, "CORPORATE": 3}
RISK_CATEGORY_IDS = {"LOW": 1, "MEDIUM": 2, "HIGH": 3, "VERY_HIGH": 4}
UNKNOWN_CODE_ID = 0

# Descriptions used in the lookup dimensions, with defaults for unmapped codes.
CUSTOMER_TYPE_DESCRIPTIONS = {
    "INDIVIDUAL": "Individual customer",
    "SME": "Small and medium enterprise",
    "CORPORATE": "Large corporate entity",
}
OTHER_CUSTOMER_TYPE = "Other customer type"
RISK_CATEGORY_DESCRIPTIONS = {
    "LOW": "Low credit risk",
    "MEDIUM": "Medium credit risk",
    "HIGH": "High credit risk",
    "VERYHIGH": "Very high credit risk",
}
OTHER_RISK_CATEGORY = "Undefined risk"

# The source system uses two spellings for the highest risk category.
VERY_HIGH_RISK_CODES = ("VERY_HIGH", "VERYHIGH")


def decode(code: Column, mapping: Mapping[str, object], default: object) -> Column:
    """Map ``code`` to its value by exact match, returning ``default`` for unmapped and null codes."""
    (first_code, first_value), *remaining_items = mapping.items()
    decoded = F.when(code == first_code, first_value)
    for next_code, value in remaining_items:
        decoded = decoded.when(code == next_code, value)
    return decoded.otherwise(default)


def customer_type_id(code: Column) -> Column:
    """Map a ``customer_type`` code to the ID stored on the customer record."""
    return decode(code, CUSTOMER_TYPE_IDS, UNKNOWN_CODE_ID)


def risk_category_id(code: Column) -> Column:
    """Map a ``risk_category`` code to the ID stored on the customer record."""
    return decode(code, RISK_CATEGORY_IDS, UNKNOWN_CODE_ID)
