"""Descriptive analysis: business questions, dashboard datasets and county comparisons."""
