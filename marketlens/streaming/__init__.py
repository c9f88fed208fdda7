"""Structured Streaming versions of the marts: kept current as rows arrive."""
