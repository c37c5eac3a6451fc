"""Generic DataFrame operators: SCD2 merges, skew-aware joins and windows, and graph algorithms."""
