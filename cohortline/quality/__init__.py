"""Reports on input data quality and on how the study's rules affect the data."""
