"""Model training, tuning, evaluation and persistence. Classifiers are binary and use MLlib."""
