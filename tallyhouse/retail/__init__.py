"""Retail pipeline that transforms raw invoice files into marts and reports."""
