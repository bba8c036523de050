"""Driving segments and trips."""
