"""Batch jobs that read the sources and update a warehouse. All jobs are safe to rerun."""
