"""Batch job entry points that read input paths and write models, exports and reports."""
