"""Descriptive epidemiology on the cohort: summary tables and curves for publication."""
