"""Plan a run's requests, send them and land the responses."""
