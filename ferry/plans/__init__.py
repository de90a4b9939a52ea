"""Whole runs: snapshot and log-based syncs, previews and run reports."""
