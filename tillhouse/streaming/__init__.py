"""Structured Streaming jobs that update the warehouse as deliveries arrive."""
