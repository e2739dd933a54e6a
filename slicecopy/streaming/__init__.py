"""Structured Streaming variants of the copy: upserts, running counts, audits."""
