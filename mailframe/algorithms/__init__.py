"""Domain-independent DataFrame algorithms that are robust to key skew."""
