"""Structured Streaming jobs. Each resumes from its checkpoint on restart without losing or duplicating rows.

Every ``start_...`` function returns the running query. With a trigger interval (``every``, e.g. ``'1 minute'``),
the query runs until stopped; otherwise it processes the available data and terminates.
"""
