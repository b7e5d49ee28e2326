"""Distributed model training and scoring on DataFrames. The driver collects only aggregates and coefficients."""
