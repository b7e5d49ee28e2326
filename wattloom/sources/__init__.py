"""Readers and writers: input tables, ZIP archives, CSV files and stored results."""
