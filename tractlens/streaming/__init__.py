"""Structured Streaming jobs that incrementally update tables as loans and corrections arrive."""
