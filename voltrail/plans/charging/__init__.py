"""Charging sessions, cost and load."""
