"""Structured Streaming jobs: audit logging, booking, validation, counting and upserts."""
