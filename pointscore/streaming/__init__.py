"""Structured Streaming jobs over the record feed."""
