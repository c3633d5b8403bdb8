"""Structured Streaming jobs over delivery batches and function error metrics."""
