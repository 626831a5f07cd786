"""Keyed table sinks with idempotent batch writes."""
