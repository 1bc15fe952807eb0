"""Data sources and sinks: input tables, stored tables, CSV and scratch space."""
