"""Ingestion and analytics for the telemetry of an LLM gateway, its tool proxy and its platform."""

__version__ = "0.1.0"
