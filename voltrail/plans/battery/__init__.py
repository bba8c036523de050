"""Idle battery losses and battery health."""
