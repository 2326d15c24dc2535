"""Structured Streaming jobs that keep tables up to date from input that may arrive out of order."""
