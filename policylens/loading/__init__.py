"""Full-table ingestion and export: CSV loads, CSV exports and source database snapshots."""
