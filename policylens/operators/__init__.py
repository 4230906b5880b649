"""Skew-tolerant DataFrame operators that keep work distributed when a key is hot."""
