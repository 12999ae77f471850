"""Analyses and data quality audits that return a DataFrame without publishing to the sheets."""
