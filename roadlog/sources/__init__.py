"""roadlog sources."""
