"""Feasibility queries over the full dataset, used when planning a new study."""
