"""Batch and streaming readers for the source data: JSON response pages and CSV exports."""
