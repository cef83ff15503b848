"""Passenger manifest pipeline: ingestion, imputation, feature binning and survival summaries."""
