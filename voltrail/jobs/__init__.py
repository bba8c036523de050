"""Batch jobs that read and write tables at given locations."""
