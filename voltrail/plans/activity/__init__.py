"""Daily and trailing totals."""
