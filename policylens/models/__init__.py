"""Fraud, underwriting approval and claim severity models.

Each model trains on rows before a cutoff date and scores rows on or after it, so its evaluation
metrics are computed on held-out data.
"""
