"""Reusable DataFrame operators that are independent of any particular data set."""
