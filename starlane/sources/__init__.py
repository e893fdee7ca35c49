"""Schemas, readers and writers for stored tables."""
