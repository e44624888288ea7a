"""Evaluate previous training runs from their logged predictions and reported metrics."""
