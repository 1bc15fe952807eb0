"""Idempotent, resumable batch jobs that keep stored tables up to date.

A job's ``update(..., *cutoffs)`` ingests all records that arrived up to the last cutoff and aren't
stored yet, in one incremental load per cutoff.
"""
