"""Streaming queries that process the available input files."""
