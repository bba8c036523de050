"""Altitude and address lookups, and the nightly backfill."""
