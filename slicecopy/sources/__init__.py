"""Readers for source tables: files, JDBC, and the record binding they share."""
