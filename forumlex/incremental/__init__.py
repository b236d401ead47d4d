"""Persisted tables updated incrementally from deliveries of new and revised comments."""
