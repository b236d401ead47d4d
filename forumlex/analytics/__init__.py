"""Analytics reports on cleaned comments, beyond the basic word ranking."""
