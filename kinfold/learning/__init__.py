"""Models for planning archive runs."""
