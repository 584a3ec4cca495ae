"""Library tests. Set the TEST_DATA_DIR environment variable to the location of the sample tables."""
