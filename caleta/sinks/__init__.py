"""Sinks: versioned tables, CSV review reports, JSON snapshots and run logs."""
