"""Structured Streaming jobs for the retail layers, marts and data quality checks.

No job sets a watermark, so late data is always processed and duplicates are dropped however late they arrive.
"""
