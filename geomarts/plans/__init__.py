"""Marts and reports, each built from input DataFrames and runnable over a data folder."""
