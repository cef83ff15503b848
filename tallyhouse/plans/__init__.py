"""End-to-end pipelines that define the stages of each daily refresh, from source to published tables."""
