"""Apply batches of inserts, conditional updates and deletes as if executed sequentially.

Processing is set-based: all statements of a kind are resolved together rather than one at a time.
"""
