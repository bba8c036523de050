"""Routes and places."""
