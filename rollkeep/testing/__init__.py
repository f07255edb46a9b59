"""Helpers for checking jobs against SQL that states their results, run in DuckDB."""
