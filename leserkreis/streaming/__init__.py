"""Continuous survey-feed jobs on Structured Streaming."""
