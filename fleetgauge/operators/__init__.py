"""Telemetry analysis operators, each a function from DataFrames to a DataFrame.

Unless documented otherwise, operators accept raw readings: they deduplicate redelivered records
and skip unusable ones. String comparisons are always exact.
"""
