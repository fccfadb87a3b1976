"""Validation and deduplication of videos for modelling, with an audit of rejected rows."""
