"""Parse landed API responses into tables of search hits, counters and comments."""
