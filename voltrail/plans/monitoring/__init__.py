"""Data quality and polling health."""
