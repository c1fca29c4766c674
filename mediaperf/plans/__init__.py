"""Batch jobs and reports, one package per subject area.

In each package, the topic modules operate on DataFrames and explicit paths, ``queries`` binds them
to a directory of input tables, and the ``.sql`` files provide reference queries for the tests.
"""
