"""Batch jobs, composed from the operators.

A job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also take ``out_dir``,
which defaults to a scratch folder. Each module also defines the DataFrame transformations that its jobs
are built from.
"""
