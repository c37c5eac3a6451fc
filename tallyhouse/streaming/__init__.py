"""Structured Streaming feeds that keep warehouse tables up to date as files arrive.

Duplicates can arrive arbitrarily late, so no watermark could bound the state store without
changing results. The feeds therefore keep their state in the stored tables and process each
batch idempotently. Combined with the query checkpoint, this gives exactly-once semantics
across restarts and failures.
"""
