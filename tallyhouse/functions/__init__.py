"""Column expressions shared by the jobs and reports, using only Spark built-in functions."""
