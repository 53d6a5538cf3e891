"""roadlog operators."""
