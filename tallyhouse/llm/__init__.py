"""Data preparation for language model training: corpus filtering, deduplication, scoring, mixing and encoding.

Document operators take a DataFrame with an integer `doc_id` column and a `text` column. They read no other columns
unless documented, and filters pass every column through unchanged, regardless of its name. Null text is treated as
empty, long text is never truncated, and empty input produces an empty result with the usual schema.
"""
