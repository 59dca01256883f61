"""Readers for topic dumps, live topics, consumer offsets and event tables."""
