"""Approximate aggregations with known error bounds, using bounded-size sketches."""
