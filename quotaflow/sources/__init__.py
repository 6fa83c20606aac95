"""Readers and writers for the raw sources and the layer tables."""
