"""Preparing text for model training: filtering, deduplication, mixing and sharding of documents and pages."""
