"""URL-based page filtering with explicit rules and host reputation, using only built-in Spark SQL functions."""
