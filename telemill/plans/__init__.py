"""DataFrame building blocks that stay exact and parallel under heavy key skew."""
