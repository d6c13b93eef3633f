"""Statistical models of the cohort.

Patient-level rows are never collected to the driver. Spark aggregates them into sums whose number
depends on the model rather than the cohort size, and scores patients with column expressions.
"""
