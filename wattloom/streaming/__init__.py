"""Structured Streaming jobs that incrementally update tables. Late data is always accepted, so none uses a watermark.

Each ``maintain_*`` function takes streaming DataFrames and returns a
:class:`~wattloom.streaming.upkeep.TableMaintainer`, which can run continuously or until all available data is
processed. Each ``stream_*`` job replays stored input tables through the corresponding maintainer.
"""
