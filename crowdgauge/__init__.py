"""Occupancy analytics on Spark: process head counts for many places, from raw feeds to reports."""

__version__ = "0.1.0"
