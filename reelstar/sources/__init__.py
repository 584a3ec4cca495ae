"""Data sources and sinks: the web API, file storage, catalog tables and SQL tables."""
