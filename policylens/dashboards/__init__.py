"""Datasets for the executive, underwriting, claims and risk dashboards.

All filtering and aggregation happens in Spark, so a front end only needs to render the results.
"""
