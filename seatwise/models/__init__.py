"""Models for imputing missing plan data, clustering universities, and forecasting."""
