"""Insert-only loading of the star schema, with auditing and failure recovery."""
