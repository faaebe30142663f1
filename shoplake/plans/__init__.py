"""Whole jobs and reports, each a function of (spark, folder of input tables)."""
