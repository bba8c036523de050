"""Energy consumption and the factors that affect it."""
