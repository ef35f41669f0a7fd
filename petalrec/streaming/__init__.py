"""Structured Streaming jobs: event ingestion, service health and alerts."""
