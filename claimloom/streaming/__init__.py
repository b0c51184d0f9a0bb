"""Structured Streaming jobs that keep the lakehouse current as claim files arrive."""
