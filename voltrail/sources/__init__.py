"""Schemas, readers and writers for all tables."""
