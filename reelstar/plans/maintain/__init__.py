"""Maintenance jobs that update rows written by the insert-only load and refresh derived tables."""
