"""Structured Streaming jobs that keep panel results current as rows and files arrive."""
