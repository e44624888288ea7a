"""Operators that prepare a text corpus for language-model training.

Unless documented otherwise, each operator preserves all input rows and appends its output columns.
An input column with the same name as an output column is overwritten; the others are unchanged.
Empty input produces an empty result with the same output schema. Inputs are evaluated more than
once, so they must be deterministic.
"""
