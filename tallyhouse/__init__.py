"""A dimensional data warehouse for banking on Spark: ETL, SCD2 history, audits, reports, streaming and models."""
