"""Shared test utilities: synthetic tables, reference parsers and comparison helpers."""
