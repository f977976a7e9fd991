"""Structured Streaming versions of the audit's continuous jobs."""
