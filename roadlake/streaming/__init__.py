"""Structured Streaming jobs: landing the feeds and live analytics on the topics."""
