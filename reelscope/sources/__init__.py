"""Schemas, file formats and stored tables."""
