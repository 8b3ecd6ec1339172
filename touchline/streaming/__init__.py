"""Structured Streaming jobs that keep the staged and rolled-up tables current."""
