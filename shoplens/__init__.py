"""Retail customer analytics on Spark: ingestion, quality checks, RFM metrics, channel economics,
segmentation, return diagnostics and dashboard tables."""
