"""Models trained on comment tokens."""
