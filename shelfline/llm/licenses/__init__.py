"""Licence detection in documents, implemented entirely with built-in Spark SQL functions."""
