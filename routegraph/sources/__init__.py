"""Readers and writers for stop tables, change feeds and palettes."""
