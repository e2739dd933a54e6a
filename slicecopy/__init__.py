"""Sliced, keyed and audited table migration on Spark.

A source table is cut into slices (all rows sharing a key such as date and
indicator).  Each slice is copied into a keyed target store, where a row with a
known primary key replaces the stored one, and the copy leaves one audit row per
slice with its source row count and cumulative elapsed time.  Around that core
the package offers slice planning, reconciliation of source against target,
profiling of the source tables and streaming variants of the copy.
"""

__version__ = "0.1.0"
