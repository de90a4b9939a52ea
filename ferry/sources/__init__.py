"""Readers: landed extracts, change logs, message logs and catalogs."""
