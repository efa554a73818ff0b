"""Structured Streaming: continuous ingestion of deliveries and incrementally maintained tables."""
