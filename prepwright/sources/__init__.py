"""Data sources: explicit schemas, raw files, landing zone objects and stored web pages."""
