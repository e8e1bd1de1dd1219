"""Resumable Structured Streaming forms of the jobs, with idempotent batch sinks."""
