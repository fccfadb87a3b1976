"""Comment sentiment scoring and per-video aggregation."""
