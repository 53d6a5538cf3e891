"""roadlog plans."""
