"""Underwriting and claims analytics on Apache Spark.

Data moves from a source database or CSV export into a raw layer, is kept current from a change
log, and is published as curated views, KPI views and dashboard datasets.
"""

__version__ = "0.1.0"
