"""Test helpers: small synthetic tables and single-machine reference implementations of the jobs."""
