"""Shared utilities for corpus operators: ragged arrays, Arrow UDFs, materialisation and connected components."""
