"""Structured Streaming forms of the metric, tag and bitmap jobs."""
