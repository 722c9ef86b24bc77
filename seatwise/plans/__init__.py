"""Multi-step jobs. Each can be resumed after an interruption without repeating completed work."""
