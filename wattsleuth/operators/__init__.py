"""Reusable DataFrame transformations: features, cohorts, splits and metrics."""
