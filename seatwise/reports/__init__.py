"""The standard reports on seats and universities."""
