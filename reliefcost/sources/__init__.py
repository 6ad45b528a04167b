"""Scans, sinks, ingestion and versioned upserts."""
