"""Core DataFrame transformations for cleaning, counting, ranking, comparison and auditing."""
