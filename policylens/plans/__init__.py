"""Definitions and publishing of the curated and analytics layers."""
