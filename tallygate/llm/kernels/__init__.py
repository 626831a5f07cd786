"""Vectorised building blocks that the operators run inside their tasks."""
