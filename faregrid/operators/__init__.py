"""Operators: plain functions from DataFrames to DataFrames.

Operators never read the clock (a moment is passed as ``as_of``) and never
collect table data to the driver.
"""
