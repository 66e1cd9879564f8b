"""Streaming jobs.

Each job stores its checkpoint and tables in ``out_dir`` and resumes from there. By default it
processes all available input and returns its table; with ``every="30 seconds"`` it keeps running
at that trigger interval.
"""
