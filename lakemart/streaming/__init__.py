"""Structured Streaming jobs over the feed: continuous silver, running country totals, a delivery monitor."""
