"""Structured Streaming versions of the sales-feed jobs."""
