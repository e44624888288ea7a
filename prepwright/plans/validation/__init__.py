"""Validation of input data against the value domains that the jobs expect."""
