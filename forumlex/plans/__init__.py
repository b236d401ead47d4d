"""Query plan helpers that keep tasks balanced under data skew."""
