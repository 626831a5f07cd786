"""Data models for sender declarations and table schemas."""
