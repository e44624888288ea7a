"""Data sinks: file exports, catalog tables, resumable stages and incrementally merged tables."""
