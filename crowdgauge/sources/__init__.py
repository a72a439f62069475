"""Readers and writers for input tables, snapshots, log files, and stored and published tables."""
