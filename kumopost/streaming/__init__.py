"""Structured Streaming jobs that keep stored tables up to date as input files arrive."""
