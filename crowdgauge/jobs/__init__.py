"""Batch jobs that load input directories into tables. All are safe to rerun, even after failure."""
