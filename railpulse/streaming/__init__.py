"""Structured Streaming ingestion of hourly taps with restart-safe upserts."""
