"""Operators: functions from DataFrames (usually a cleaned ``Store``) to DataFrames."""
