"""End-to-end jobs that read from input directories and write tables and reports."""
