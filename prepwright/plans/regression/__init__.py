"""Linear regression of a label on two features."""
