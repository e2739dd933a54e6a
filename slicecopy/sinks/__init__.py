"""Keyed target stores: upsert by primary key into partitioned Parquet."""
