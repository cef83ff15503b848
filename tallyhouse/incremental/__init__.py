"""Incremental updates to stored layers from delivery batches, without a full rebuild.

Batch IDs increase monotonically. Loads are idempotent and atomic: replaying a batch ID is a no-op, and an
interrupted batch commits nothing.
"""
