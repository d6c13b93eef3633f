"""DataFrame transformations used to build the study and its reports.

To guard against data skew, event rows are first reduced with a map-side partial aggregation,
usually to one row per person and day. Joins and windows by person run only after that, when each
person's row count is bounded by the number of calendar days.
"""
