"""Incremental work snapshots: a keyed upsert table fed in batches or by Structured Streaming."""
