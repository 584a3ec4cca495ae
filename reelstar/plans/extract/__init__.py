"""Transform landed responses into typed entries, enriched movies and the four staging tables."""
