"""Incremental jobs over arriving files, with idempotent sinks and checkpoints."""
