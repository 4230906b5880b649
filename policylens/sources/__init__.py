"""Data sources and sinks: Parquet directories, CSV files and source databases."""
