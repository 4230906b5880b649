"""Tools for claims investigators: customer linkage, full-text search and document parsing."""
