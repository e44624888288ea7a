"""Census data: typed ingestion, enrichment, bias checks and an income model."""
