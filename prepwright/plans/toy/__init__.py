"""A minimal staged flow with two features and a label, intended as a template for larger flows."""
