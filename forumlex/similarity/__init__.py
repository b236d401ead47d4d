"""Subreddit text similarity: word vectors, nearest neighbours, families (clusters) and themes."""
