"""Readers for the archive corpus and its catalogs."""
