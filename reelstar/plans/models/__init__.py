"""Statistics and Spark ML models built from the snapshot history."""
