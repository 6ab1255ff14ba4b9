"""Structured Streaming jobs that keep model tables current from daily feeds."""
