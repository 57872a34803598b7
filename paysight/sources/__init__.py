"""Readers and decoders for the raw inputs: change messages, fee lines, exports."""
