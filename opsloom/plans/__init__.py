"""The batch jobs and views of each subject area, composed from the operators and models.

Every area has a ``queries`` module whose functions take a session and a folder of input tables, run
one job or view from there, and return its result.
"""
