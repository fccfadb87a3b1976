"""Descriptive statistics, correlations and breakdowns of the cleaned videos."""
