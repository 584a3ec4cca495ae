"""Batch jobs, with one package per subject area.

Each package contains DataFrame transformations, a ``queries`` module that runs them on
a directory of tables, and equivalent SQL files for cross-checking the results.
"""
