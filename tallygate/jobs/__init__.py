"""Batch jobs that load and repair tables. Streaming queries run the loaders on each micro-batch."""
