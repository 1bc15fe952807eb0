"""Text preprocessing for language model training.

The operators take and return DataFrames; :mod:`fleetgauge.llm.queries` applies them to a directory
of tables. Nothing else in the library imports this package.
"""
