"""Structured Streaming runners: per-batch processing with checkpoints."""
