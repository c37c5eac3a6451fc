"""Logical plans for the star schema: DataFrame transformations that write nothing to storage."""
