"""Regressions, classifiers and forecasts. Training runs on Spark; only coefficients and trees are collected."""
