"""Structured Streaming jobs that read change files from an input directory.

Spark delivers each micro-batch at least once and every sink here is idempotent, so the jobs have
exactly-once semantics across restarts.
"""
