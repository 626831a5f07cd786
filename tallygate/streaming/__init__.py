"""Structured Streaming jobs for table ingestion and live views."""
