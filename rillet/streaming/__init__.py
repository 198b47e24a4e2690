"""Structured Streaming forms of the keyed scans, count batches and window jobs."""
