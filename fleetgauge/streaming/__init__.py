"""Structured Streaming jobs. Each keeps its checkpoint and its tables in one folder.

Streams are expected in broker arrival order, with arbitrary micro-batch boundaries. Time comes from
the data and never from the wall clock, so a replay gives the same result as a live run.
"""
