"""Scalar helpers: Spark SQL fragments for text, dates and URLs, and single-page HTML parsing."""
