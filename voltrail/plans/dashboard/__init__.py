"""Status cards, logs and timelines."""
