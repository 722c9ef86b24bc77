"""Data quality checks and repairs for the facts. Reports never clean implicitly, as that would change their results."""
