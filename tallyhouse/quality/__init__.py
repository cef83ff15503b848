"""Data quality for invoice lines: scoring, profiling, audits and repairs."""
