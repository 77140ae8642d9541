"""Readers for the lake tables and published snapshot files."""
