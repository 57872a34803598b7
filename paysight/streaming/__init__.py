"""Structured Streaming jobs over the change stream and the fee-line stream."""
